"""Streaming jobs for the loyalty programme. Like the shop jobs, they process available data and resume from checkpoints."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from patronage.functions.expressions import (
    array_sum,
    round_to_cents,
    evaluate_once,
    aliased_columns,
)
from patronage.operators import uplift
from patronage.sources.outputs import OutputFolder
from patronage.streaming.arrivals import (
    read_table_stream,
    stream_changelog,
    foreach_update_batch,
)
from patronage.streaming.upserts import UpsertTable

# Maximum number of receipt shards (the ``share`` column) per client. Keeps per-key state small, even for a house card.
SHARES_PER_CLIENT = 1 << 16

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
# Times are epoch microseconds. A shard with no timestamps uses this as first_time and its negation as last_time.
_TIME_SENTINEL = 2**62
_SHARD_DTYPE = np.dtype(
    [
        (name, "i8")
        for name in (
            "share",
            "batch_id",
            "n_transactions",
            "n_product_lines",
            "first_time",
            "last_time",
        )
    ]
    + [("amount", "f8"), ("total_quantity", "f8")]
)
_ROLLUP_FUNCTIONS = {
    "n_transactions": np.sum,
    "amount": np.sum,
    "n_product_lines": np.sum,
    "total_quantity": np.sum,
    "first_time": np.min,
    "last_time": np.max,
}
_CLIENT_COLUMNS = pd.Index(["client_id", *_ROLLUP_FUNCTIONS])


def stream_basket_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each client's purchase history from receipts whose lines may span several batches.

    A late line can increase a receipt's amount or make its timestamp earlier, so running totals are not enough. The job
    uses two levels of keyed state instead: each shard stores a subset of a client's receipts, and each client stores the
    latest totals per shard. A batch looks up only the shards and clients that it updates, with no table scan.
    """
    out = OutputFolder(spark, output_dir)
    shard_updates = stream_changelog(
        out,
        "receipt_shares",
        _aggregate_shard_totals(
            read_table_stream(spark, data_dir, "loyalty_purchases")
        ),
    )
    output_schema = shard_updates.select(*_CLIENT_COLUMNS).schema
    # Pack the totals into one column: Spark converts each column per client, which costs far more than the rollup.
    packed = shard_updates.select(
        "client_id",
        *aliased_columns(totals=f"concat_ws(' ', {', '.join(_SHARD_DTYPE.names)})"),
    )
    totals = packed.groupBy("client_id").applyInPandasWithState(
        _client_totals,
        output_schema,
        "shares binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    histories = totals.select(
        "client_id",
        "n_transactions",
        *aliased_columns(
            total_purchase_sum=round_to_cents("amount"),
            n_product_lines="n_product_lines",
            total_quantity="total_quantity",
        ),
        *aliased_columns(
            first_receipt=_micros_to_timestamp_expr(
                f"nullif(first_time, {_TIME_SENTINEL})"
            )
        ),
        *aliased_columns(
            last_receipt=_micros_to_timestamp_expr(
                f"nullif(last_time, {-_TIME_SENTINEL})"
            )
        ),
    )
    table = UpsertTable(out, "basket_history", ["client_id"], dict(histories.dtypes))
    foreach_update_batch(out, table.name, histories, table.upsert)
    return table.read()


def stream_campaign_response(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each arm's response rate with its Wilson interval after every batch of campaign outcomes."""
    out = OutputFolder(spark, output_dir)
    counts = uplift.arm_counts(read_table_stream(spark, data_dir, "campaign_outcomes"))
    counts_table = UpsertTable(
        out, "arm_counts", ["treatment_flg"], dict(counts.dtypes)
    )

    def publish_rates(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert(batch_df, batch_id)
        out.write_json("campaign_response", uplift.arm_rates(counts_table.read()))

    foreach_update_batch(out, counts_table.name, counts, publish_rates)
    return uplift.arm_rates(counts_table.read())


def _aggregate_shard_totals(lines: DataFrame) -> DataFrame:
    """Aggregate receipt lines by client and shard, keeping each receipt's distinct amounts and timestamps in state."""
    time_expr = f"coalesce(timestampdiff(MICROSECOND, {_EPOCH}, transaction_datetime), {_TIME_SENTINEL})"
    shards = lines.groupBy(
        "client_id",
        *aliased_columns(share=f"pmod(xxhash64(transaction_id), {SHARES_PER_CLIENT})"),
    ).agg(
        *aliased_columns(
            seen=f"collect_set(struct(transaction_id AS id, {time_expr} AS time, purchase_sum AS amount))",
            n_product_lines="count(*)",
            total_quantity="coalesce(sum(product_quantity), 0D)",
        )
    )
    sorted_arrays = evaluate_once(
        by_time="sort_array(seen)",
        by_amount="sort_array(transform(seen, x -> struct(x.id, x.amount)), false)",
    )

    def first_per_receipt_expr(array_column: str) -> str:
        return f"filter({array_column}, (x, at) -> at = 0 OR NOT x.id <=> {array_column}[at - 1].id)"

    receipt_times_expr = f"{first_per_receipt_expr('by_time')}.time"
    return shards.select("*", sorted_arrays).select(
        *("client_id", "share", "n_product_lines", "total_quantity"),
        *aliased_columns(
            n_transactions=f"bigint(size({receipt_times_expr}))",
            amount=array_sum(
                first_per_receipt_expr("by_amount"), "coalesce(x.amount, 0D)"
            ),
            first_time=f"array_min({receipt_times_expr})",
            last_time=f"coalesce(array_max(array_remove({receipt_times_expr}, {_TIME_SENTINEL})), {-_TIME_SENTINEL})",
        ),
    )


def _client_totals(
    key: tuple, changes: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Roll up a client's totals from the latest batch of each shard, tolerating duplicate and out-of-order updates."""
    shards = np.frombuffer(state.get[0] if state.exists else b"", _SHARD_DTYPE)
    for pdf in changes:
        shards = np.concatenate(
            [shards, np.loadtxt(pdf["totals"].tolist(), _SHARD_DTYPE, ndmin=1)],
            dtype=_SHARD_DTYPE,
        )
        shards = shards[np.lexsort((-shards["batch_id"], shards["share"]))]
        shards = shards[np.diff(shards["share"], prepend=-1) != 0]
    state.update((shards.tobytes(),))
    totals = (
        agg_func(shards[name]).item() for name, agg_func in _ROLLUP_FUNCTIONS.items()
    )
    yield pd.DataFrame(
        np.array([[*key, *totals]], object), columns=_CLIENT_COLUMNS, dtype=object
    )


def _micros_to_timestamp_expr(microseconds: str) -> str:
    return f"timestampadd(MICROSECOND, {microseconds}, {_EPOCH})"
