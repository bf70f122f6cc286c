"""Both fraud marts kept current from the payment log and the dimension feed, by adding and taking back.

A batch changes the marts' sums only by what it brings: new alerts are added; a changed payment is
taken from its old day and card type and added to its new ones; the past alerts and payments of a changed client,
merchant or card move from its old country, category or card type to the new one. For that, the sums of
alerts are kept by client and by merchant, and those of alerts and payments by card, each in runs sorted by that id. So a
batch reads itself, the kept rows of its own ids, and the small totals by day, never the logs again.

Both logs feed one query, so a batch is whole or not at all. All that a batch reads was written by earlier
ones, and it replaces only what it wrote itself: replayed after a failure, it gives the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.marts import RunSpan, effectiveness_rows, summary_rows
from cardwatch.operators.scoring import detect_alerts, split_valid_alerts
from cardwatch.plans.daily import CARD_TYPE_MART, MART_PARTITION, SUMMARY_MART, mart_dates
from cardwatch.plans.storage import replace_partitions, write_parquet
from cardwatch.sources.payments import conform_payments
from cardwatch.sources.schemas import DIMENSION_FEED, PAYMENT_STREAM
from cardwatch.streaming.replication import ReplicaStore, dimension_store
from cardwatch.streaming.seen import SeenRecords

COUNT, MONEY = "bigint", "decimal(25,2)"
#: What is summed for each mart, with its type.
ALERT_SUMS = {"n": COUNT, "amount": MONEY, "score": MONEY, "high": COUNT, "medium": COUNT}
CARD_SUMS = {"alerts": COUNT, "amount_sum": MONEY, "high": COUNT, "volume": COUNT}
LARGEST = "amount_max"
DIMENSIONS = {"clients": "country", "merchants": "category", "cards": "card_type_id", "card_types": None}


def added_up(rows: DataFrame, keys: Sequence[str], sums: dict[str, str], largest: bool = False) -> DataFrame:
    """Sums by keys, in their own types; with ``largest`` also the largest amount of an alert."""
    totals = [F.sum(c).cast(t).alias(c) for c, t in sums.items()]
    return rows.groupBy(*keys).agg(*totals, *([F.max(LARGEST).alias(LARGEST)] if largest else []))


def _times(rows: DataFrame, sign: int, sums: dict[str, str]) -> DataFrame:
    return rows.withColumns({c: (F.col(c) * sign).cast(t) for c, t in sums.items()})


class SumStore(ReplicaStore):
    """Sums by several keys, found again by the first of them. Runs are added up, not resolved by offset."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sums: dict[str, str], largest: bool = False):
        # rows are dealt to buckets by all keys, so that a merchant with a tenth of all alerts fills no bucket alone
        super().__init__(spark, root, columns=[*keys, *sums, *([LARGEST] if largest else [])], key=keys[0], prepare=lambda rows: rows,
                         together=keys)
        self.keys, self.sums, self.largest = list(keys), sums, largest

    def _resolve(self, df: DataFrame) -> DataFrame:
        return added_up(df, self.keys, self.sums, self.largest).select(*self.columns)


class LiveMarts:
    """The state of both marts in ``root`` and how a batch changes it."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame], span: RunSpan, merge_at: int = 10):
        """``base`` holds the dimension tables as they were before the feed, by the feed's names."""
        self.spark, self.root, self.base, self.span, self.merge_at = spark, root.rstrip("/"), base, span, merge_at
        self.dimensions = {name: dimension_store(spark, f"{self.root}/{name}", name) for name in DIMENSIONS}
        self.payments = ReplicaStore(spark, f"{self.root}/payments", columns=["id", "topic_offset", "is_deleted", "card_id", "_run"],
                                     prepare=self._payment_days)
        self.by_client = SumStore(spark, f"{self.root}/alerts_by_client", ["client_id", "merchant_id", "_run"], ALERT_SUMS)
        self.by_merchant = SumStore(spark, f"{self.root}/alerts_by_merchant", ["merchant_id", "client_id", "_run"], ALERT_SUMS)
        self.by_card = SumStore(spark, f"{self.root}/by_card", ["card_id", "_run"], CARD_SUMS, largest=True)
        self.seen = SeenRecords(f"{self.root}/seen")

    @property
    def marts(self) -> dict[str, str]:
        return {name: f"{self.root}/{name}" for name in (SUMMARY_MART, CARD_TYPE_MART)}

    def _day(self, time: str = "transaction_date") -> Column:
        return F.when(self.span.covers(F.col(time)), self.span.run_index(F.col(time)))

    def _payment_days(self, log: DataFrame) -> DataFrame:
        return conform_payments(log).withColumn("_run", self._day())

    def _totals(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """The totals after the batch before."""
        if batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch={batch_id - 1}")

    def _changed(self, name: str, batch_id: int) -> DataFrame:
        """Ids whose column changed in a batch: ``old`` and ``new`` hold its value, NULL where the row is missing."""
        store, column = self.dimensions[name], DIMENSIONS[name]
        new = store.read_batch(batch_id)
        old = store.lookup(new, batch_id, after=False)

        def value(rows: DataFrame, alias: str) -> DataFrame:
            return rows.select("id", F.col("topic_offset").alias(f"{alias}_offset"),
                               F.when(~F.col("is_deleted"), F.struct(F.col(column).alias("v"))).alias(alias))

        both = value(new, "new").join(value(old, "old"), "id", "left")
        return both.where(F.col("new_offset") > F.coalesce("old_offset", F.lit(-2))).where(
            ~F.col("new").eqNullSafe(F.col("old"))).select("id", "old", "new")

    def _named(self, rows: DataFrame, name: str, id_column: str, batch_id: int, after: bool, as_column: str,
               ids: DataFrame | None = None) -> DataFrame:
        """Add a dimension's column, as it stood before or after a batch; rows whose dimension row is missing go.

        A lookup goes through its ids several times. ``ids`` has them where ``rows`` would be computed anew each time.
        """
        found = self.dimensions[name].lookup((rows if ids is None else ids).select(F.col(id_column).alias("id")), batch_id, after)
        return rows.join(found.where(~F.col("is_deleted")).select(
            F.col("id").alias(id_column), F.col(DIMENSIONS[name]).alias(as_column)), id_column)

    def _moved(self, rows: DataFrame | None, changed: DataFrame, id_column: str, as_column: str, sums: dict[str, str]) -> DataFrame | None:
        """Kept sums of changed ids, taken back under the old value and added under the new one."""
        if rows is None:
            return None
        rows = rows.join(changed.withColumnRenamed("id", id_column), id_column)
        gone = _times(rows.where("old IS NOT NULL").withColumn(as_column, F.col("old.v")), -1, sums)
        come = rows.where("new IS NOT NULL").withColumn(as_column, F.col("new.v"))
        return gone.withColumn("_gone", F.lit(True)).unionByName(come.withColumn("_gone", F.lit(False))).drop("old", "new")

    def _new_alerts(self, log: DataFrame, batch_id: int) -> DataFrame:
        """Accepted alerts of a batch by client, merchant, card and day, without those raised before."""
        accepted, _ = split_valid_alerts(self.seen.new_in(detect_alerts(log), batch_id))
        level = F.col("alert_level")
        return accepted.withColumn("_run", self._day()).where("_run IS NOT NULL").groupBy("client_id", "merchant_id", "card_id", "_run").agg(
            F.count("*").alias("n"), F.sum("amount").cast(MONEY).alias("amount"), F.sum("risk_score").cast(MONEY).alias("score"),
            F.count_if(level == "high").alias("high"), F.count_if(level == "medium").alias("medium"), F.max("amount").alias(LARGEST))

    def _volume_changes(self, batch_id: int) -> DataFrame:
        """Payments by card and day: those that a batch brought, less what their ids were before."""
        new = self.payments.read_batch(batch_id)
        old = self.payments.lookup(new, batch_id, after=False)
        counted = "NOT is_deleted AND card_id IS NOT NULL AND _run IS NOT NULL"
        if old is not None:
            late = new.join(old.select("id", F.col("topic_offset").alias("known")), "id").where("topic_offset <= known").select("id")
            new = new.join(late, "id", "left_anti")
            old = old.join(new.select("id"), "id", "left_semi").where(counted).select("card_id", "_run", F.lit(-1).alias("volume"))
        new = new.where(counted).select("card_id", "_run", F.lit(1).alias("volume"))
        return new if old is None else new.unionByName(old)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring both marts up to a batch of records of both logs (those of the feed have a topic)."""
        batch = batch.persist()
        if batch_id == 0:
            for name, store in self.dimensions.items():
                store.seed(self.base[name])
        feed = batch.where("topic IS NOT NULL").select(*DIMENSION_FEED.names)
        log = batch.where("topic IS NULL").select(*PAYMENT_STREAM.names)
        fed = not feed.isEmpty()
        if fed:
            for store in self.dimensions.values():
                store.write_batch(feed, batch_id)
        changed = {name: self._changed(name, batch_id).persist() for name in ("clients", "merchants", "cards")
                   if fed and self._wrote(self.dimensions[name], batch_id)}

        alerts = self._new_alerts(log, batch_id).persist()
        self.payments.write_batch(log, batch_id)
        volume = [self._volume_changes(batch_id)] if self._wrote(self.payments, batch_id) else []
        activity = alerts.select("card_id", "_run", F.col("n").alias("alerts"), F.col("amount").alias("amount_sum"), "high",
                                 F.lit(0).alias("volume"), LARGEST)
        for rows in volume:
            activity = activity.unionByName(rows, allowMissingColumns=True)
        activity = added_up(activity.fillna(0, ["alerts", "amount_sum", "high", "volume"]), ["card_id", "_run"], CARD_SUMS, True).persist()

        days = self._update_summary(alerts, changed, batch_id)
        type_days = self._update_card_types(activity, changed, batch_id)
        every_day = batch_id == 0 or fed and self._wrote(self.dimensions["card_types"], batch_id)
        self._write_marts(batch_id, days, range(self.span.days) if every_day else type_days)

        self.seen.remember(log, batch_id)
        for store in (*self.dimensions.values(), self.payments, self.by_client, self.by_merchant, self.by_card):
            if self.merge_at:
                store.compact(batch_id, self.merge_at)
        for kept in (batch, alerts, activity, *changed.values()):
            kept.unpersist()

    @staticmethod
    def _wrote(store: ReplicaStore, batch_id: int) -> bool:
        return any(r.batch == batch_id and r.level == 0 for r in store.all_runs())

    def _update_summary(self, alerts: DataFrame, changed: dict[str, DataFrame], batch_id: int) -> list[int]:
        """Write the summary's totals after a batch; returns the days that changed."""
        parts = [self._named(self._named(alerts, "clients", "client_id", batch_id, True, "country"),
                             "merchants", "merchant_id", batch_id, True, "merchant_category", ids=alerts)]
        computed = []
        # first clients move under the old categories, then merchants under the new countries
        for name, store, id_column, as_column, other in (
                ("clients", self.by_client, "client_id", "country", ("merchants", "merchant_id", False, "merchant_category")),
                ("merchants", self.by_merchant, "merchant_id", "merchant_category", ("clients", "client_id", True, "country"))):
            if name in changed:
                kept = store.lookup(changed[name].withColumnRenamed("id", id_column), batch_id, after=False)
                moved = self._moved(kept, changed[name], id_column, as_column, ALERT_SUMS)
                if moved is not None:
                    computed.append(moved := moved.persist())
                    dimension, other_id, after, column = other
                    parts.append(self._named(moved, dimension, other_id, batch_id, after, column))
        self.by_client.write_batch(alerts.select(*self.by_client.columns), batch_id)
        self.by_merchant.write_batch(alerts.select(*self.by_merchant.columns), batch_id)
        keys = ["_run", "country", "merchant_category"]
        change = added_up(_union(parts, [*keys, *ALERT_SUMS]), keys, ALERT_SUMS).persist()
        schema = f"_run int, country string, merchant_category string, {_ddl(ALERT_SUMS)}"
        total = added_up(self._totals("summary_totals", batch_id, schema).unionByName(change), keys, ALERT_SUMS)
        write_parquet(total.where("n <> 0"), f"{self.root}/summary_totals/batch={batch_id}")
        days = [r[0] for r in change.select("_run").distinct().collect()]
        for rows in (change, *computed):
            rows.unpersist()
        return days

    def _update_card_types(self, activity: DataFrame, changed: dict[str, DataFrame], batch_id: int) -> list[int]:
        """Write the card types' totals after a batch; returns the days that changed."""
        columns = ["_run", "card_type_id", *CARD_SUMS, LARGEST, "_gone"]
        parts = [self._named(activity, "cards", "card_id", batch_id, True, "card_type_id").withColumn("_gone", F.lit(False))]
        if "cards" in changed:
            kept = self.by_card.lookup(changed["cards"].withColumnRenamed("id", "card_id"), batch_id, after=False)
            moved = self._moved(kept, changed["cards"], "card_id", "card_type_id", CARD_SUMS)
            parts += [moved] if moved is not None else []
        self.by_card.write_batch(activity, batch_id)
        keys = ["_run", "card_type_id"]
        change = _union(parts, columns).persist()
        old = self._totals("card_type_totals", batch_id, f"_run int, card_type_id long, {_ddl(CARD_SUMS)}, {LARGEST} decimal(15,2)")
        come = change.withColumn(LARGEST, F.when(~F.col("_gone"), F.col(LARGEST))).drop("_gone")
        total = added_up(old.unionByName(come), keys, CARD_SUMS, True)
        if len(parts) > 1:
            # a largest amount can't be taken back: where a card that held it has left, the day's cards are compared again
            lost = (change.where("_gone").join(old.select(*keys, F.col(LARGEST).alias("held")), keys)
                    .where(F.col(LARGEST) >= F.col("held")).select(*keys).distinct().persist())
            if not lost.isEmpty():
                total = self._with_largest(total, lost, batch_id)
        write_parquet(total.where("alerts <> 0 OR volume <> 0"), f"{self.root}/card_type_totals/batch={batch_id}")
        days = [r[0] for r in change.select("_run").distinct().collect()]
        change.unpersist()
        return days

    def _with_largest(self, total: DataFrame, lost: DataFrame, batch_id: int) -> DataFrame:
        """Totals with the largest amount of some days and card types taken from the kept rows of all their cards."""
        days = [r[0] for r in lost.select("_run").distinct().collect()]
        runs = [r for r in self.by_card.all_runs() if r.batch < batch_id or r.batch == batch_id and r.level == 0]
        live = [r for bucket_runs in self.by_card._live(runs).values() for r in bucket_runs]
        cards = self.by_card._read(live).where(F.col("_run").isin(days) & F.col(LARGEST).isNotNull())
        found = (self._named(cards, "cards", "card_id", batch_id, True, "card_type_id").join(lost, ["_run", "card_type_id"], "left_semi")
                 .groupBy("_run", "card_type_id").agg(F.max(LARGEST).alias("found")))
        return (total.join(lost.withColumn("again", F.lit(True)), ["_run", "card_type_id"], "left")
                .join(found, ["_run", "card_type_id"], "left")
                .withColumn(LARGEST, F.when(F.col("again"), F.col("found")).otherwise(F.col(LARGEST))).drop("again", "found"))

    def _write_marts(self, batch_id: int, days: Sequence[int], type_days: Sequence[int]) -> None:
        """Replace the partitions of the days that changed."""
        dates = mart_dates(self.span)
        if days:
            totals = self.spark.read.parquet(f"{self.root}/summary_totals/batch={batch_id}").where(F.col("_run").isin(list(days)))
            replace_partitions(summary_rows(totals, self.span), self.marts[SUMMARY_MART], MART_PARTITION, [dates[d] for d in days])
        if type_days:
            totals = self.spark.read.parquet(f"{self.root}/card_type_totals/batch={batch_id}")
            types = self.dimensions["card_types"]
            current = types.lookup(types.state().select("id"), batch_id, after=True).where(~F.col("is_deleted"))
            chosen = [dates[d] for d in type_days]
            rows = effectiveness_rows(current, totals.drop("volume"), totals.select("_run", "card_type_id", "volume"), self.span)
            replace_partitions(rows.where(F.col(MART_PARTITION).isin([str(d) for d in chosen])), self.marts[CARD_TYPE_MART],
                               MART_PARTITION, chosen)


def _ddl(sums: dict[str, str]) -> str:
    return ", ".join(f"{c} {t}" for c, t in sums.items())


def _union(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    rows = parts[0].select(*columns)
    for part in parts[1:]:
        rows = rows.unionByName(part.select(*columns))
    return rows


def start_live_marts(payments: DataFrame, feed: DataFrame, marts: LiveMarts, checkpoint: str, available_now: bool = False,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start the query over both logs, read as streams."""
    writer = (payments.unionByName(feed, allowMissingColumns=True).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(marts.apply))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
