"""Ranked lexical search: each query's best documents by BM25, exactly and in integers.

Queries are hashed into blocks. A join brings each segment's posting lists together with the terms of a block, a task
finds that segment's best documents (see ``best_first``), and a window keeps the best of all segments. A sixteenth of
the segments is searched first, and the scores found there let the search pass over most of every other segment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.llm.batches import flatten_lists, sizes_to_offsets
from tailmark.llm.best_first import ImpactLists, Queries, top_k_documents
from tailmark.llm.documents import sanitize_text
from tailmark.llm.inverted_index import ALL_DOCUMENTS_TERM
from tailmark.llm.saved import save
from tailmark.llm.words import WORD_PATTERN, ascii_lower
from tailmark.operators.skew import top_rows
from tailmark.runtime import spread

PILOT_SAMPLE_ONE_IN = 16

_MATCH_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 with its k1 in tenths and its b in percent. Weights are in thousandths and impacts in millionths."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, n_holders: Column, n_docs: int) -> Column:
        return F.floor(1000 * F.ln((2 * n_docs + 2) / (2 * n_holders + 1)))

    def length_factors(
        self, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """In percent. The product can outgrow 64 bits in a very large corpus, so it is taken in Python's integers."""
        return (
            100
            - self.b_percent
            + self.b_percent * n_docs * lengths.astype(object) // n_terms
        ).astype(np.int64)

    def impacts(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        return 10**9 * counts // (1000 * counts + self.k1_tenths * length_factors)


def search(
    index: DataFrame,
    queries: DataFrame,
    top_k: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = 2**14,
) -> DataFrame:
    """Each query's ``top_k`` documents with a score above 0: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``index`` comes from ``build_index`` and is read once. ``queries`` has ``item_id`` and ``text``; a block has about
    ``block_terms`` of their terms. A score sums weight times impact over all the terms of the whole query, repeats
    included. Equal scores go by ascending ``doc_id``, null last, and a document that was indexed twice is listed twice.
    Repeated queries count once, and those that share only an id are answered apart. Null and empty queries, and empty
    tables, give no rows. Other columns are ignored.
    """
    if top_k < 1:
        raise ValueError("At least one document must be asked for.")
    texts = queries.select("item_id", sanitize_text().alias("text")).distinct()
    asked = save(texts.withColumn("query", F.monotonically_increasing_id())).rows
    terms = F.array_append(
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0),
        ALL_DOCUMENTS_TERM,
    )
    uses = save(
        asked.select("query", F.explode(terms).alias("term"))
        .groupBy("query", "term")
        .count()
    )
    lists = save(
        save(uses.rows.select("term").distinct()).attach(index, ["term"], "left_semi")
    ).rows

    is_whole = F.col("term") == ALL_DOCUMENTS_TERM
    length = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda total, count: total + count
    )
    [(n_docs, n_terms)] = (
        lists.filter(is_whole)
        .agg(F.sum(F.size("docs")), F.sum(length))
        .fillna(0)
        .collect()
    )
    weights = save(
        lists.groupBy("term").agg(
            scoring.weight(F.sum(F.size("docs")), n_docs).alias("weight")
        )
    )
    weighted = weights.attach(uses.rows, ["term"], spread_by="query").filter(
        is_whole | (F.col("weight") > 0)
    )
    block = F.pmod(F.xxhash64("query"), F.lit(uses.n_rows // block_terms + 1))
    weighted = weighted.select(
        block.alias("block"), "term", "query", F.expr("weight * count AS weight")
    )

    def search_segment(rows: pa.Table) -> pa.Table:
        return _search_segment(rows, top_k, scoring, n_docs, n_terms)

    def found_in(segments: DataFrame, floored: DataFrame) -> DataFrame:
        use = F.struct("query", "weight", "floor")
        wanted = floored.groupBy("block", "term").agg(F.collect_list(use).alias("uses"))
        work = spread(
            save(wanted).attach(segments, ["term"], spread_by="segment"),
            "segment",
            "block",
        )
        return work.groupBy("segment", "block").applyInArrow(
            search_segment, _MATCH_SCHEMA
        )

    def best(found: DataFrame) -> DataFrame:
        return top_rows(
            found, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], top_k
        )

    is_scouted = F.col("segment") % PILOT_SAMPLE_ONE_IN == 0
    scouted = save(
        best(
            found_in(
                lists.filter(is_scouted),
                weighted.withColumn("floor", F.lit(1).cast("long")),
            )
        )
    ).rows
    floors = scouted.filter(F.col("place") == top_k).selectExpr(
        "query", "score AS floor"
    )
    others = found_in(
        lists.filter(~is_scouted),
        weighted.join(floors, "query", "left").fillna(1, "floor"),
    )
    ranked = best(others.union(scouted.drop("place"))).join(
        asked.select("query", "item_id"), "query"
    )
    return ranked.selectExpr("item_id", "place AS rank", "doc_id", "score")


def _search_segment(
    rows: pa.Table, top_k: int, scoring: Bm25, n_docs: int, n_terms: int
) -> pa.Table:
    is_whole = pc.equal(rows["term"], ALL_DOCUMENTS_TERM)
    doc_ids, lengths = (
        rows.filter(is_whole)[name][0].values for name in ("doc_ids", "counts")
    )
    rows = rows.filter(pc.invert(is_whole))
    if not len(rows):
        return pa.table(
            dict.fromkeys(["query", "doc_id", "score"], np.empty(0, np.int64))
        )
    rows = rows.take(np.argsort(-pc.list_value_length(rows["docs"]).to_numpy()))
    (docs, term), (counts, _) = (
        flatten_lists(rows[name].combine_chunks()) for name in ("docs", "counts")
    )
    factors = scoring.length_factors(lengths.to_numpy(), n_docs, n_terms)
    impacts = scoring.impacts(
        counts.to_numpy().astype(np.int64), factors[docs.to_numpy()]
    )
    lists = ImpactLists(
        docs.to_numpy(), impacts, sizes_to_offsets(np.bincount(term)), len(doc_ids)
    )

    uses, used_list = flatten_lists(rows["uses"].combine_chunks())
    query, weights, floors = (field.to_numpy() for field in uses.flatten())
    order = np.argsort(query, kind="stable")
    ids, firsts, sizes = np.unique(query, return_index=True, return_counts=True)
    found = top_k_documents(
        lists,
        Queries(used_list[order], weights[order], sizes_to_offsets(sizes)),
        floors[firsts],
        top_k,
    )
    return pa.table(
        {
            "query": ids[found[:, 0]],
            "doc_id": doc_ids.take(found[:, 1]),
            "score": found[:, 2],
        }
    )
