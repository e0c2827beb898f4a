"""Incremental loads, merges and partition repairs for fact tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.frames import cached, collect_distinct_dates
from ordermill.functions.measures import sum_amount
from ordermill.functions.times import date_isin
from ordermill.models.marts import LINE_FACT, ORDER_FACT, derive_model
from ordermill.models.staging import Staging, stage
from ordermill.operators.joins import filter_by_batch_keys
from ordermill.operators.merge import find_mismatched_days, upsert
from ordermill.session import run_together
from ordermill.sources.store import StoreView, Table, TableStore, Transaction
from ordermill.sources.warehouse import Warehouse

# Default high-water mark for a table with no dated rows.
INITIAL_HIGH_WATER_MARK = date(1900, 1, 1)

LINE_KEY = ("order_item_id",)
LANDED_REVIEWS = Table("raw_order_reviews")
PENDING_SCORES = Table("scores_without_order")


def high_water_mark(view: StoreView, table: Table) -> date:
    """Return a table's latest partition date without scanning any rows."""
    return max(view.days(table) - {None}, default=INITIAL_HIGH_WATER_MARK)


def load_increment(
    store: TableStore, table: Table, model: DataFrame, key: Sequence[str] = ()
) -> None:
    """Load all of `model` on the first run, and only rows past the high-water mark afterwards.

    Rows are upserted on `key` if one is given, and appended otherwise. New model columns are added
    to the table schema, and removed ones are retained. Incremental runs skip rows with a null date
    and late-arriving rows; use `repair_days` to load them.
    """
    with store.transaction() as transaction:
        if table not in transaction:
            transaction.replace(table, model)
            return
        new_rows = model.where(
            F.col(table.partition_by) > high_water_mark(transaction, table)
        )
        if not key:
            transaction.append(table, new_rows)
            return
        with cached(new_rows) as increment:
            if not increment.isEmpty():
                upsert(transaction, table, increment, key)


def load_line_fact(staging: Staging, store: TableStore) -> None:
    """Load the line fact incrementally, reading only partitions past its high-water mark."""
    view = store.view()
    if LINE_FACT in view:
        staging = staging.landed_after(high_water_mark(view, LINE_FACT))
    load_increment(store, LINE_FACT, derive_model(staging, LINE_FACT.name), LINE_KEY)


def repair_days(
    store: TableStore, table: Table, correct: DataFrame
) -> set[date | None]:
    """Overwrite only the partitions that differ from `correct`, and return their dates."""
    with store.transaction() as transaction:
        days = find_mismatched_days(
            transaction.read(table), correct, table.partition_by
        )
        if days:
            transaction.replace_days(
                table, correct.where(date_isin(table.partition_by, days)), days
            )
    return days


def repair_line_fact(store: TableStore, correct: DataFrame) -> DataFrame:
    """Repair the line fact; return each repaired day's line count and revenue, before and after."""
    before = store.view()
    days = repair_days(store, LINE_FACT, correct)
    lines = (
        before.read(LINE_FACT, days)
        .withColumn("repaired", F.lit(False))
        .unionByName(store.read(LINE_FACT, days).withColumn("repaired", F.lit(True)))
    )
    return lines.groupBy("order_date").agg(
        F.expr("count_if(NOT repaired) AS lines_before"),
        F.expr("count_if(repaired) AS lines_after"),
        sum_amount(F.expr("if(repaired, NULL, gross_item_value)")).alias(
            "revenue_before"
        ),
        sum_amount(F.expr("if(repaired, gross_item_value, NULL)")).alias(
            "revenue_after"
        ),
    )


def merge_into_order_fact(
    store: TableStore, orders: DataFrame, reviews: DataFrame
) -> None:
    """Merge new orders and reviews into the order fact, keeping each order's highest score.

    `orders` holds fact rows, with or without a score; those already in the table are ignored.
    A review that arrives before its order is buffered in `PENDING_SCORES`. Only partitions with
    a changed score are rewritten, and the merge is idempotent.
    """
    if "review_score" not in orders.columns:
        orders = orders.withColumn("review_score", F.lit(None).cast("int"))
    scores = reviews.select("order_id", "review_score").dropna()
    with store.transaction() as transaction:
        if PENDING_SCORES in transaction:
            scores = scores.unionByName(transaction.read(PENDING_SCORES))
        target = (
            transaction.read(ORDER_FACT)
            if ORDER_FACT in transaction
            else orders.limit(0)
        )
        with cached(_join_with_stored_orders(orders, scores, target)) as joined:
            pending = joined.where("stored IS NULL AND arrived IS NULL")
            pending = pending.selectExpr("order_id", "new_score AS review_score")
            run_together(
                store.spark,
                lambda: _store_changed_orders(transaction, joined),
                lambda: transaction.replace(PENDING_SCORES, pending),
            )


def merge_late_reviews(warehouse: Warehouse, raw_reviews: DataFrame) -> None:
    """Ingest new reviews; merge them and orders past the high-water mark into the order fact."""
    with warehouse.raw.transaction() as transaction:
        row_struct = F.struct(*raw_reviews.columns).alias("row")
        existing = transaction.read(LANDED_REVIEWS).select(row_struct)
        duplicates = filter_by_batch_keys(
            raw_reviews.select(row_struct), existing, ["row"]
        )
        transaction.append(
            LANDED_REVIEWS, raw_reviews.exceptAll(duplicates.select("row.*"))
        )
    last_day = high_water_mark(warehouse.marts.view(), ORDER_FACT)
    new_orders = derive_model(
        Staging.landed(warehouse.raw).landed_after(last_day), ORDER_FACT.name
    )
    merge_into_order_fact(
        warehouse.marts, new_orders, stage("stg_order_reviews", raw_reviews)
    )


def _join_with_stored_orders(
    orders: DataFrame, scores: DataFrame, target: DataFrame
) -> DataFrame:
    """Return each order ID's incoming row (`arrived`), `new_score` and current state (`stored`)."""
    incoming = orders.selectExpr("order_id", "struct(*) AS arrived")
    max_scores = scores.groupBy("order_id").agg(
        F.max("review_score").alias("new_score")
    )
    batch_keys = orders.select("order_id").union(scores.select("order_id"))
    existing = target.selectExpr(
        "order_id", "struct(order_date, review_score) AS stored"
    )
    existing = filter_by_batch_keys(batch_keys, existing, ["order_id"])
    return incoming.join(max_scores, "order_id", "full").join(
        existing, "order_id", "left"
    )


def _store_changed_orders(transaction: Transaction, joined: DataFrame) -> None:
    df = joined.where("stored IS NULL AND arrived IS NOT NULL").select(
        "arrived.*", "new_score"
    )
    affected_days = set()
    if ORDER_FACT in transaction:
        updates = joined.where(
            """stored IS NOT NULL
               AND greatest(new_score, stored.review_score) IS DISTINCT FROM stored.review_score"""
        )
        affected_days = collect_distinct_dates(updates, "stored.order_date")
        existing = transaction.read(ORDER_FACT, affected_days)
        existing = existing.join(
            updates.select("order_id", "new_score"), "order_id", "left"
        )
        df = existing.unionByName(df, allowMissingColumns=True)
    merged = df.withColumn("review_score", F.greatest("review_score", "new_score"))
    transaction.replace_days(ORDER_FACT, merged.drop("new_score"), affected_days)


def score_changes(before: StoreView, after: StoreView) -> DataFrame:
    """Classify each order as inserted, updated or kept between two versions of the order fact."""
    previous = before.read(ORDER_FACT).selectExpr(
        "order_id", "review_score AS previous_score", "true AS existed"
    )
    joined = after.read(ORDER_FACT).join(previous, "order_id", "left")
    return joined.selectExpr(
        "order_id",
        "order_date",
        "review_score",
        "previous_score",
        """CASE WHEN existed IS NULL THEN 'inserted'
                WHEN review_score <=> previous_score THEN 'kept'
                ELSE 'updated' END AS merge_action""",
    )
