"""Settling return requests into two tables: refunds to pay and rejects to answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.return_requests import settled_requests
from basketry.sources.batch_log import commit_snapshot, read_snapshot


def return_request_settlement(spark: SparkSession, return_requests: DataFrame, order_lines: DataFrame,
                              feed: DataFrame, out_root: str) -> DataFrame:
    """Write ``<out>/refunds`` (accepted) and ``<out>/rejects`` (with the reason); return both together.

    The settlement is worked out once and written as a whole; both tables are
    read from that, so they never disagree.
    """
    settled = settled_requests(return_requests, order_lines, feed)
    commit_snapshot(settled, f"{out_root}/settlement")
    written = read_snapshot(spark, f"{out_root}/settlement", settled.schema)
    commit_snapshot(written.where("decision = 'accepted'").drop("decision", "status_at_request"),
                    f"{out_root}/refunds")
    commit_snapshot(written.where("decision != 'accepted'").drop("refund"), f"{out_root}/rejects")
    return written
