"""Streaming ingestion: parse raw lines into typed tables and deduplicate payments."""

from pyspark.sql import DataFrame

from tillwise.operators.events import (
    EVENT_KEY,
    HAS_COMPLETE_KEY,
    deduplicate_events,
    drop_null_keys,
)
from tillwise.operators.lines import (
    FEED_TABLES,
    QUARANTINE_TABLE,
    summarize_files,
    parse_lines,
    route_lines,
)
from tillwise.plans.joins import prune_by_broadcast_or_bloom
from tillwise.plans.stages import cached, run_concurrently
from tillwise.sources.versioned import TransactionId, Fold
from tillwise.streaming.runner import StreamRunner


def ingest_lines(lines_df: DataFrame, runner: StreamRunner) -> DataFrame:
    """Append each line to its typed table or the quarantine table, and update and return the per-file summary."""
    summary_table = runner.store.table("file_tally")
    sum_exprs = [
        f"sum({name}) AS {name}"
        for name in ("line_count", "payments", "views", "rejected")
    ]
    merge_rule = Fold(["file_name"], [*sum_exprs, "max(latest_time) AS latest_time"])
    tables = {name: runner.store.timeline(name) for name in FEED_TABLES.values()}
    tables[QUARANTINE_TABLE] = runner.store.table(QUARANTINE_TABLE)

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        with cached(parse_lines(batch_df)) as parsed_df:
            summary_table.merge(summarize_files(parsed_df), merge_rule, txn_id)
            routed_dfs = route_lines(parsed_df)
            run_concurrently(
                batch_df.sparkSession,
                lambda name: tables[name].append(routed_dfs[name], txn_id),
                tables,
            )

    runner.run("ingest_lines", lines_df, process_batch)
    return summary_table.read()


def deduplicate_payments(payments_df: DataFrame, runner: StreamRunner) -> DataFrame:
    """Append each payment once, however late its duplicates arrive, and quarantine rows with an incomplete key."""
    unique_table = runner.store.timeline("unique_payments")
    quarantine_table = runner.store.timeline("unidentified_payments", "load_date")

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        # Duplicates share a timestamp, so only this batch's time ranges need to be scanned.
        existing_df = prune_by_broadcast_or_bloom(
            unique_table.read_around(drop_null_keys(batch_df).select(EVENT_KEY)),
            batch_df,
            EVENT_KEY,
        )
        unique_table.append(
            deduplicate_events(batch_df).join(existing_df, EVENT_KEY, "left_anti"),
            txn_id,
        )
        quarantine_table.append(batch_df.filter(f"NOT ({HAS_COMPLETE_KEY})"), txn_id)

    runner.run("unique_payments", payments_df, process_batch)
    return unique_table.read()
