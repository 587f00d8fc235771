"""Feed formats, the quality gate and staging to one typed schema.

A feed format is data: its header, its ordered named rules and the
expressions that produce the staging columns. Adding a client format means
adding a :class:`FeedFormat`, not new pipeline code. The gate and staging
are plain Column expressions chosen per row by the client's format, so a
whole table of lines is gated and staged in one narrow, code-generated stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions import (EPOCH_MAX, EPOCH_MIN, date_or_null, decimal_or_null,
                                epoch_to_local_date, field, int_or_null, long_or_null,
                                split_fields, trim_blanks)
from feedmart.operators.sizing import bounded_broadcast

FIELDS = "_fields"

Rule = tuple[str, Callable[[Column], Column]]


def _count_ok(index: int) -> Callable[[Column], Column]:
    return lambda f: int_or_null(trim_blanks(field(f, index))).isNotNull()


def _field_count(n: int) -> Callable[[Column], Column]:
    return lambda f: F.size(f) == n


def _date_ok(index: int) -> Callable[[Column], Column]:
    # The date is checked untrimmed: a space beside it rejects the line.
    return lambda f: date_or_null(field(f, index)).isNotNull()


def _epoch_ok(index: int) -> Callable[[Column], Column]:
    return lambda f: long_or_null(trim_blanks(field(f, index))).between(EPOCH_MIN, EPOCH_MAX)


@dataclass(frozen=True)
class FeedFormat:
    """One client feed format: field layout, gate rules and staging expressions."""

    name: str
    header: str
    rules: Sequence[Rule]
    cust_id: Callable[[Column], Column]
    region_key: Callable[[Column], Column]
    reg_date: Callable[[Column], Column]
    count_index: int
    payment_index: int

    @property
    def fields(self) -> list[str]:
        return self.header.split(",")


# Branch format: the customer is branch code + client id, the region is a name.
BRANCH = FeedFormat(
    name="branch",
    header="branch,client_id,region,first_purchase,orders_count,payment_sum",
    rules=(("field_count", _field_count(6)), ("date", _date_ok(3)), ("count", _count_ok(4))),
    cust_id=lambda f: F.concat(trim_blanks(field(f, 0)), trim_blanks(field(f, 1))),
    region_key=lambda f: trim_blanks(field(f, 2)),
    reg_date=lambda f: date_or_null(field(f, 3)),
    count_index=4,
    payment_index=5,
)

# Outlet format: the customer is the e-mail, the region comes from the outlet
# code, the registration is epoch seconds.
OUTLET = FeedFormat(
    name="outlet",
    header="email,filial_id,reg_timestamp,orders_last_month,payment_sum",
    rules=(("field_count", _field_count(5)), ("epoch", _epoch_ok(2)), ("count", _count_ok(3))),
    cust_id=lambda f: trim_blanks(field(f, 0)),
    region_key=lambda f: trim_blanks(field(f, 1)),
    reg_date=lambda f: epoch_to_local_date(long_or_null(trim_blanks(field(f, 2)))),
    count_index=3,
    payment_index=4,
)

FORMATS: dict[str, FeedFormat] = {BRANCH.name: BRANCH, OUTLET.name: OUTLET}
UNKNOWN_FORMAT_RULE = "format"


def _per_format(build: Callable[[FeedFormat], Column], otherwise: Column | None = None) -> Column:
    expr = None
    for fmt in FORMATS.values():
        cond = F.col("feed_format") == F.lit(fmt.name)
        expr = F.when(cond, build(fmt)) if expr is None else expr.when(cond, build(fmt))
    return expr.otherwise(otherwise) if otherwise is not None else expr


def _first_failed(fmt: FeedFormat) -> Column:
    f = F.col(FIELDS)
    expr = None
    for name, rule in fmt.rules:
        failed = ~F.coalesce(rule(f), F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def with_format(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Attach each client's ``feed_format`` (broadcast: the registry is small)."""
    registry = bounded_broadcast(clients.select("client_code", "feed_format"))
    return lines.join(registry, "client_code", "left")


def validate(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Gate every line: adds ``accepted`` and ``failed_rule`` (first failing rule).

    Rules run in the format's order and a NULL rule result is a failure, so
    every line lands in exactly one of accepted and rejected. A client without
    a registered format fails rule ``format``. The split fields stay in the
    ``_fields`` column for staging.
    """
    # As a row of its own, each line is split once. A plain column would be split again
    # for every rule of a filter on the outcome.
    df = with_format(lines, clients).withColumn(FIELDS, F.explode(F.array(split_fields(F.col("line")))))
    failed = _per_format(_first_failed, F.lit(UNKNOWN_FORMAT_RULE))
    return df.withColumn("failed_rule", failed).withColumn("accepted", F.col("failed_rule").isNull())


def lacks_only_payment() -> Column:
    """Whether a gated line was rejected for nothing but an empty payment: it ends in
    a comma, is one field short, and its date and count pass their rules."""
    f = F.col(FIELDS)

    def rest(fmt: FeedFormat) -> Column:
        passed = F.size(f) == len(fmt.fields) - 1
        for name, rule in fmt.rules:
            if name != "field_count":
                passed &= F.coalesce(rule(f), F.lit(False))
        return passed

    short = F.coalesce(F.col("failed_rule") == "field_count", F.lit(False))
    return short & trim_blanks("line").endswith(",") & _per_format(rest, F.lit(False))


def region_table(spark, names: Sequence[str]) -> DataFrame:
    """A region list of values from names in their fixed order: each id is the
    name's 1-based position, so names are only ever appended and stored ids
    never change. Unknown names map to 0 at lookup time."""
    if len(set(names)) != len(names):
        raise ValueError("region names must be unique")
    return spark.createDataFrame(list(enumerate(names, start=1)),
                                 "region_id int, region_name string")


def region_keys(regions: DataFrame, outlets: DataFrame) -> DataFrame:
    """(feed_format, region_key, region_id): how each format's region field maps
    to a list-of-values id. Branch feeds name the region; outlet feeds give an
    outlet code compared as text."""
    branch = regions.select(F.lit(BRANCH.name).alias("feed_format"),
                            F.col("region_name").alias("region_key"), "region_id")
    outlet = (outlets.join(regions, "region_name")
              .select(F.lit(OUTLET.name).alias("feed_format"),
                      F.col("outlet_code").alias("region_key"), "region_id"))
    return branch.unionByName(outlet)


STAGED_COLUMNS = ["client_code", "period", "file_id", "line_no", "cust_id", "region_id",
                  "reg_date", "orders_cnt", "payment_sum"]


def stage_columns(validated: DataFrame, regions: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add the staging columns to gated lines (any line; rejected ones get
    whatever their fields allow). Unknown region keys get region 0."""
    f = F.col(FIELDS)
    lookup = bounded_broadcast(region_keys(regions, outlets))
    df = validated.withColumn("region_key", _per_format(lambda fmt: fmt.region_key(f)))
    df = df.join(lookup, ["feed_format", "region_key"], "left")
    return (df
            .withColumn("region_id", F.coalesce(F.col("region_id"), F.lit(0)))
            .withColumn("cust_id", _per_format(lambda fmt: fmt.cust_id(f)))
            .withColumn("reg_date", _per_format(lambda fmt: fmt.reg_date(f)))
            .withColumn("orders_cnt", _per_format(
                lambda fmt: int_or_null(trim_blanks(field(f, fmt.count_index)))))
            .withColumn("payment_sum", _per_format(
                lambda fmt: decimal_or_null(trim_blanks(field(f, fmt.payment_index))))))


def stage(validated: DataFrame, regions: DataFrame, outlets: DataFrame,
          extra: Sequence[str] = ()) -> DataFrame:
    """Accepted lines normalised to the staging schema (plus ``extra`` columns)."""
    staged = stage_columns(validated.where("accepted"), regions, outlets)
    return staged.select(*STAGED_COLUMNS, *extra)


def apply_rule(staged_all: DataFrame, rule: Column, name: str = "custom") -> DataFrame:
    """Add a caller's rule on top of the standard ones.

    ``staged_all`` is the output of :func:`stage_columns` over every gated
    line. The rule is a boolean Column over staged values, checked only on
    lines that pass the standard rules; NULL counts as failure. Any Column
    works, including a vectorised ``pandas_udf``.
    """
    custom_failed = F.when(F.col("accepted") & ~F.coalesce(rule, F.lit(False)), F.lit(name))
    return (staged_all.withColumn("failed_rule", F.coalesce("failed_rule", custom_failed))
            .withColumn("accepted", F.col("failed_rule").isNull()))
