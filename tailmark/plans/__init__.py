"""Runnable jobs: each reads its inputs from directories, applies operators and returns its main result.

Jobs that write data take an ``output`` directory, which defaults to a new directory under the session's
``spark.checkpoint.dir``. Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling
module, and the tests compare their results.
"""
