"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikalek's 2011 thesis).

The context-free pass labels each block as good (G), bad (B), near-good (N) or short (S). The context-sensitive pass
resolves each run of N and S from the nearest G or B blocks. Both operate on a per-page array, so there is no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.llm.documents import sanitize_text
from tailmark.llm.html_blocks import split_blocks
from tailmark.llm.page_regions import ASIDE, FURNITURE, STORY
from tailmark.llm.words import STOP_WORDS


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; densities are fractions of a block's characters or words."""

    short_length: int = 70
    long_length: int = 200
    low_stop_words: float = 0.10
    high_stop_words: float = 0.18
    foreign_stop_words: float = 0.05
    link_density: float = 0.3
    story_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add or replace ``text`` with the good blocks from each row's ``html``, one per line in page order.

    Both passes run over all blocks. The first also uses markup (see ``page_regions``): blocks in the main content are
    promoted, blocks in asides are demoted, and boilerplate is labelled bad. A page with almost no known stop words is
    treated as foreign-language and exempt from the stop word thresholds.

    Null or empty pages and pages with no good blocks get an empty text, and empty input produces no rows. Pages are
    parsed in full regardless of length or nesting depth. Duplicate rows are preserved, and other columns pass through
    regardless of their names.
    """
    blocks, runs = F.col("blocks"), F.col("runs")
    labelled_pages = (
        pages.select(
            F.struct("*").alias("row"),
            split_blocks(sanitize_text("html"), rules.stop_words).alias("blocks"),
        )
        .withColumn(
            "is_foreign", F.explode(F.array(_is_foreign_language(blocks, rules)))
        )
        .withColumn(
            "labels",
            F.array_join(
                F.transform(blocks, lambda block: _classify_block(block, rules)), ""
            ),
        )
        .withColumn(
            "runs",
            F.regexp_extract_all(
                _promote_labels(F.col("labels")), F.lit("[GB]|[NS]+"), 0
            ),
        )
    )

    def classify_run(run: Column, index: Column) -> Column:
        return _classify_by_context(
            run,
            *(F.coalesce(F.get(runs, index + offset), F.lit("B")) for offset in (-1, 1))
        )

    is_good = F.flatten(F.transform(runs, classify_run))
    text = F.array_join(
        F.zip_with(blocks, is_good, lambda block, keep: F.when(keep, block["text"])),
        "\n",
    )
    return labelled_pages.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _is_foreign_language(blocks: Column, rules: BlockRules) -> Column:
    """Check whether non-boilerplate text has too few stop words. The caller uses ``explode`` to evaluate this once."""

    def add_excess(total: Column, block: Column) -> Column:
        excess = block["n_chars"] * (
            block["stop_word_density"] - rules.foreign_stop_words
        )
        return total + F.when(block["zone"] != FURNITURE, excess).otherwise(0)

    return F.aggregate(blocks, F.lit(0.0), add_excess) < 0


def _classify_block(block: Column, rules: BlockRules) -> Column:
    """Assign a block's first-pass label. Headings get a provisional H, and short blocks that end a sentence get N."""
    length = block["n_chars"]
    in_main_content = block["zone"] == STORY
    stop_word_density = F.when(F.col("is_foreign"), rules.high_stop_words).otherwise(
        block["stop_word_density"]
    )
    base_label = (
        F.when(
            block["text"].contains("\N{COPYRIGHT SIGN}") & (length < rules.long_length),
            "B",
        )
        .when(block["is_heading"], "H")
        .when(
            length < rules.short_length,
            F.when(block["text"].rlike("[.!?。！？]$"), "N").otherwise("S"),
        )
        .when(
            (stop_word_density >= rules.high_stop_words)
            & (length >= rules.long_length),
            "G",
        )
        .when(stop_word_density >= rules.low_stop_words, "N")
        .otherwise("B")
    )
    max_link_density = F.when(in_main_content, rules.story_link_density).otherwise(
        rules.link_density
    )
    return (
        F.when(
            (block["zone"] == FURNITURE) | (block["link_density"] > max_link_density),
            "B",
        )
        .when(in_main_content, F.translate(base_label, "BSHN", "NNGG"))
        .when(block["zone"] == ASIDE, F.translate(base_label, "GN", "SS"))
        .otherwise(base_label)
    )


def _promote_labels(labels: Column) -> Column:
    """Relabel headings shortly before prose as N and the rest as S, then promote N to G if the page has no G block."""
    resolved = F.translate(
        F.regexp_replace(labels, "H(?=[HS]{0,3}[GN])", "N"), "H", "S"
    )
    return F.when(labels.contains("G"), resolved).otherwise(
        F.translate(resolved, "N", "G")
    )


def _classify_by_context(run: Column, prev_label: Column, next_label: Column) -> Column:
    """Return whether each block in a run is good, based on the adjacent labels (second pass).

    An N/S run between two bad blocks is rejected entirely. Otherwise, short blocks are trimmed from the side next to
    a bad block, up to the first near-good block.
    """
    size = F.length(run)
    first = (
        F.when(prev_label == "B", size - F.length(F.ltrim(run, F.lit("S")))).otherwise(
            0
        )
        + 1
    )
    last = F.when(next_label == "B", F.length(F.rtrim(run, F.lit("S")))).otherwise(size)
    is_rejected = (
        (run == "B")
        | ((run != "G") & (prev_label == "B") & (next_label == "B"))
        | (first > last)
    )
    spans = [(False, first - 1), (True, last - first + 1), (False, size - last)]
    keep_mask = F.concat(
        *[F.array_repeat(F.lit(is_good), count) for is_good, count in spans]
    )
    return F.when(is_rejected, F.array_repeat(F.lit(False), size)).otherwise(keep_mask)
