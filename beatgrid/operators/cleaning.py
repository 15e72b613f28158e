"""Cleaning and validation of raw report lines.

Raw lines arrive with every field as text. Sentinel strings become NULL, the
date, hour, weight, district and coordinates are parsed (unparseable values
become NULL), lines without a date, without a zone or with an hour outside
0..23 are set aside, and zone names are canonicalised and aliased.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from beatgrid import config
from beatgrid.functions import calendar
from beatgrid.functions.names import canonical_name
from beatgrid.functions.rounding import round_half_up
from beatgrid.sources.schemas import RAW_REPORT_FIELDS

CLEAN_COLUMNS = (
    "report_id", "source_year", "date", "hour", "band", "dow", "week_start", "zone",
    "district", "category", "subcategory", "flag_a", "flag_b", "lat", "lon", "qty",
)


#: A decimal number with an optional exponent.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
#: A date as it should be written.
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def null_token(col: Column | str, tokens: Iterable[str] = config.NULL_TOKENS) -> Column:
    """The value, or NULL when it equals one of the tokens exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)


def nullify_tokens(df: DataFrame, columns: Iterable[str] = RAW_REPORT_FIELDS,
                   tokens: Iterable[str] = config.NULL_TOKENS) -> DataFrame:
    """Turns sentinel strings into NULL in the given string columns."""
    tokens = tuple(tokens)
    return df.withColumns({c: null_token(c, tokens) for c in columns})


def _finite_double(c: Column) -> Column:
    """Decimal text parsed as a double; other text, ``NaN`` too, becomes NULL.
    The cast alone would also take type suffixes, as in ``5d``."""
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def parse_date(c: Column) -> Column:
    """A real calendar day written year-month-day with hyphens, else NULL."""
    # The cast is several times faster, but takes other layouts too.
    return F.when(c.rlike(_DATE), c.try_cast("date")).otherwise(F.try_to_date(c, "yyyy-MM-dd"))


def parse_hour(c: Column) -> Column:
    return _finite_double(c)


def _bad_hour(hour: Column) -> Column:
    return ~F.coalesce(hour.between(0, 23), F.lit(False))


def parse_quantity(c: Column) -> Column:
    """Number truncated toward zero; 1 when missing or unparseable."""
    return F.coalesce(_finite_double(c).try_cast("int"), F.lit(1))


def parse_integral(c: Column) -> Column:
    """An integral number (``07``, ``12.0``) as int, else NULL."""
    d = _finite_double(c)
    return F.when(d == F.floor(d), d.try_cast("int"))


def parse_coordinate(c: Column) -> Column:
    """Decimal degrees; 0 or unparseable becomes NULL."""
    d = _finite_double(c)
    return F.when(d != 0, d)


def validation_rules(date: Column, hour: Column, zone: Column) -> dict[str, Column]:
    """The three validation rules, each on its own, over token-nulled text:
    no_date (missing or not a real day), no_zone (missing) and bad_hour
    (missing, unparseable or outside 0..23)."""
    return {
        "no_date": parse_date(date).isNull(),
        "no_zone": zone.isNull(),
        "bad_hour": _bad_hour(parse_hour(hour)),
    }


def rule_flags(raw: DataFrame) -> DataFrame:
    """Adds the validation rules as boolean columns; raw text stays as it is."""
    return raw.withColumns(validation_rules(null_token("date"), null_token("hour"), null_token("zone")))


def apply_aliases(df: DataFrame, aliases: DataFrame, column: str = "zone") -> DataFrame:
    """Replaces a whole canonical name that equals an alias by its zone.

    The alias table is a small hand-kept dimension (repeated rows are copies);
    it is de-duplicated and joined left, and adaptive execution broadcasts it
    from its measured size.
    """
    a = aliases.select(F.col("alias").alias("_alias"), F.col("zone").alias("_alias_zone")).dropDuplicates(["_alias"])
    joined = df.join(a, F.col(column) == F.col("_alias"), "left")
    return joined.withColumn(column, F.coalesce(F.col("_alias_zone"), F.col(column))).drop("_alias", "_alias_zone")


def typed_reports(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Raw lines with tokens nulled and every field parsed, before validation.
    Date and hour are parsed once and everything else follows from them."""
    t = nullify_tokens(raw)
    t = t.withColumns({"date": parse_date(F.col("date")), "hour": parse_hour(F.col("hour"))})
    date, hour = F.col("date"), F.col("hour")
    return t.select(
        "report_id", "source_year", "ingested_at", *extra,
        date.isNull().alias("no_date"),
        F.col("zone").isNull().alias("no_zone"),
        _bad_hour(hour).alias("bad_hour"),
        "date", "hour",
        calendar.band(hour).alias("band"),
        calendar.dow(date).alias("dow"),
        calendar.week_start(date).alias("week_start"),
        canonical_name(F.col("zone")).alias("zone"),
        parse_integral(F.col("district")).alias("district"),
        F.col("category"),
        F.col("subcategory"),
        F.coalesce(F.col("weapon_used") == F.lit(config.FLAG_TRUE), F.lit(False)).alias("flag_a"),
        F.coalesce(F.col("motorbike_used") == F.lit(config.FLAG_TRUE), F.lit(False)).alias("flag_b"),
        parse_coordinate(F.col("lat")).alias("lat"),
        parse_coordinate(F.col("lon")).alias("lon"),
        parse_quantity(F.col("qty")).alias("qty"),
    )


def clean_incidents(raw: DataFrame, aliases: DataFrame, keep_ingested_at: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """One row per kept report line (repeats included) with the 16 clean columns
    and the ``extra`` columns of the line.

    A line is kept iff it has a date, a zone and an hour in 0..23. The filter
    sits right after parsing, so Spark evaluates it before the alias join.
    """
    return _kept(typed_reports(raw, extra), aliases, keep_ingested_at, extra)


def _kept(typed: DataFrame, aliases: DataFrame, keep_ingested_at: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    t = apply_aliases(typed.where(~(F.col("no_date") | F.col("no_zone") | F.col("bad_hour"))), aliases)
    cols = list(CLEAN_COLUMNS)
    if keep_ingested_at:
        cols.insert(1, "ingested_at")
    return t.select(*cols, *extra)


def clean_versions(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per report line with ``ingested_at`` and the clean columns. A line that
    fails validation keeps only its id and time, so that it can hide older versions."""
    valid = ~(F.col("no_date") | F.col("no_zone") | F.col("bad_hour"))
    known = [c if c == "report_id" else F.when(valid, F.col(c)).alias(c) for c in CLEAN_COLUMNS]
    return apply_aliases(typed_reports(raw).select("ingested_at", *known), aliases).select("report_id", "ingested_at", *CLEAN_COLUMNS[1:])


_QUALITY = "rows_total long, no_date long, no_zone long, bad_hour long, rows_kept long"


def _quality_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if("no_date").alias("no_date"),
        F.count_if("no_zone").alias("no_zone"),
        F.count_if("bad_hour").alias("bad_hour"),
        F.count_if(~(F.col("no_date") | F.col("no_zone") | F.col("bad_hour"))).alias("rows_kept"),
    ]


def _with_percent(counts: DataFrame) -> DataFrame:
    kept_share = F.try_divide(F.col("rows_kept").cast("double"), F.col("rows_total").cast("double"))
    return counts.withColumn("pct_dropped", round_half_up(F.lit(100.0) * (F.lit(1.0) - kept_share), 2))


def quality_report(raw: DataFrame) -> DataFrame:
    """One row: lines in total, failing each rule (counted on its own), kept,
    and the percent dropped rounded half up to 2 decimals."""
    return _with_percent(rule_flags(raw).agg(*_quality_counts()))


def audited_incidents(raw: DataFrame, aliases: DataFrame) -> tuple[DataFrame, Observation]:
    """The clean incidents, and the counts of the quality report, which are
    taken on the way while the incidents are written."""
    counts = Observation()
    return _kept(typed_reports(raw).observe(counts, *_quality_counts()), aliases), counts


def observed_quality(spark: SparkSession, counts: Observation) -> DataFrame:
    """The quality report of incidents that have been written."""
    found = counts.get
    return _with_percent(spark.createDataFrame([tuple(found[f.split()[0]] for f in _QUALITY.split(", "))], _QUALITY))


def rejected_reports(raw: DataFrame) -> DataFrame:
    """Every raw line failing at least one rule, with its raw date, hour and
    zone exactly as loaded and the rules it breaks, in rule order."""
    reasons = F.filter(
        F.array(
            F.when(F.col("no_date"), F.lit("no_date")),
            F.when(F.col("no_zone"), F.lit("no_zone")),
            F.when(F.col("bad_hour"), F.lit("bad_hour")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        rule_flags(raw)
        .where(F.col("no_date") | F.col("no_zone") | F.col("bad_hour"))
        .select("report_id", "source_year", "ingested_at", "date", "hour", "zone", reasons.alias("reasons"))
    )


# Equivalent SQL (DuckDB dialect) of the cleaning steps, used to test them.
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in config.NULL_TOKENS)


def null_token_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END"


def _double_sql(c: str) -> str:
    return f"CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END"


def canonical_name_sql(c: str) -> str:
    """Canonical zone name in SQL: trim, upper, strip accents keeping Ñ,
    drop other non-ASCII, collapse spaces."""
    s = f"upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
    s = f"replace({s}, 'Ñ', chr(1))"
    s = f"regexp_replace(strip_accents({s}), '[^\\x01-\\x7F]', '', 'g')"
    s = f"replace({s}, chr(1), 'Ñ')"
    return f"regexp_replace({s}, '\\s+', ' ', 'g')"


TYPED_REPORTS_SQL = f"""
SELECT report_id, source_year, ingested_at,
       TRY_STRPTIME(d_raw, '%Y-%m-%d')::DATE AS date,
       h AS hour, d_raw, z_raw,
       CAST(floor(h / 4) AS INTEGER) AS band,
       district_raw, category, subcategory, weapon_used, motorbike_used, lat_raw, lon_raw, qty_raw
FROM (
  SELECT report_id, source_year, ingested_at,
         {null_token_sql('date')} AS d_raw,
         {_double_sql(null_token_sql('hour'))} AS h,
         {null_token_sql('zone')} AS z_raw,
         {null_token_sql('district')} AS district_raw,
         {null_token_sql('category')} AS category,
         {null_token_sql('subcategory')} AS subcategory,
         {null_token_sql('weapon_used')} AS weapon_used,
         {null_token_sql('motorbike_used')} AS motorbike_used,
         {null_token_sql('lat')} AS lat_raw,
         {null_token_sql('lon')} AS lon_raw,
         {null_token_sql('qty')} AS qty_raw
  FROM reports) t
"""

CLEAN_INCIDENTS_SQL = f"""
SELECT report_id, source_year, date, hour, band,
       CAST(isodow(date) - 1 AS INTEGER) AS dow,
       CAST(date_trunc('week', date) AS DATE) AS week_start,
       COALESCE(a.zone, c.zone) AS zone,
       CASE WHEN dd = floor(dd) THEN CAST(dd AS INTEGER) END AS district,
       category, subcategory,
       COALESCE(weapon_used = 'SI', false) AS flag_a,
       COALESCE(motorbike_used = 'SI', false) AS flag_b,
       CASE WHEN la <> 0 THEN la END AS lat,
       CASE WHEN lo <> 0 THEN lo END AS lon,
       COALESCE(TRY_CAST(trunc(qd) AS INTEGER), 1) AS qty
FROM (
  SELECT *, {canonical_name_sql('z_raw')} AS zone,
         {_double_sql('district_raw')} AS dd,
         {_double_sql('lat_raw')} AS la,
         {_double_sql('lon_raw')} AS lo,
         {_double_sql('qty_raw')} AS qd
  FROM ({TYPED_REPORTS_SQL}) t
  WHERE date IS NOT NULL AND z_raw IS NOT NULL AND hour IS NOT NULL AND hour >= 0 AND hour <= 23) c
LEFT JOIN (SELECT DISTINCT alias, zone FROM zone_aliases) a ON a.alias = c.zone
"""

QUALITY_REPORT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_total,
       CAST(count(*) FILTER (WHERE no_date) AS BIGINT) AS no_date,
       CAST(count(*) FILTER (WHERE no_zone) AS BIGINT) AS no_zone,
       CAST(count(*) FILTER (WHERE bad_hour) AS BIGINT) AS bad_hour,
       CAST(count(*) FILTER (WHERE NOT (no_date OR no_zone OR bad_hour)) AS BIGINT) AS rows_kept,
       floor(100 * (1 - count(*) FILTER (WHERE NOT (no_date OR no_zone OR bad_hour)) / count(*)) * 100 + 0.5) / 100 AS pct_dropped
FROM (SELECT date IS NULL AS no_date, z_raw IS NULL AS no_zone,
             (hour IS NULL OR hour < 0 OR hour > 23) AS bad_hour
      FROM ({TYPED_REPORTS_SQL}) t) r
"""

REJECTED_REPORTS_SQL = f"""
SELECT report_id, source_year, ingested_at, date, hour, zone,
       list_filter([CASE WHEN no_date THEN 'no_date' END, CASE WHEN no_zone THEN 'no_zone' END,
                    CASE WHEN bad_hour THEN 'bad_hour' END], lambda x: x IS NOT NULL) AS reasons
FROM (
  SELECT *, TRY_STRPTIME({null_token_sql('date')}, '%Y-%m-%d') IS NULL AS no_date,
         {null_token_sql('zone')} IS NULL AS no_zone,
         coalesce(NOT ({_double_sql(null_token_sql('hour'))} BETWEEN 0 AND 23), true) AS bad_hour
  FROM reports) r
WHERE no_date OR no_zone OR bad_hour
"""


def reissued_reports(raw: DataFrame) -> DataFrame:
    """Reports loaded in more than one version (distinct ingested_at): how
    many versions, first and last load, and whether the weight or the
    category changed between versions. Exact repeats are one version."""
    qty = F.coalesce(F.col("qty"), F.lit("\u0000"))
    cat = F.coalesce(F.col("category"), F.lit("\u0000"))
    # One row per version first, so that plain counts and extremes are enough.
    versions = raw.groupBy("report_id", "ingested_at").agg(
        F.min(qty).alias("_q0"), F.max(qty).alias("_q1"), F.min(cat).alias("_c0"), F.max(cat).alias("_c1"))
    per_report = versions.groupBy("report_id").agg(
        F.count("*").alias("versions"),
        F.min("ingested_at").alias("first_loaded"),
        F.max("ingested_at").alias("last_loaded"),
        (F.min("_q0") < F.max("_q1")).alias("qty_changed"),
        (F.min("_c0") < F.max("_c1")).alias("category_changed"),
    )
    return per_report.where(F.col("versions") > 1)


REISSUED_REPORTS_SQL = """
SELECT report_id, CAST(count(DISTINCT ingested_at) AS BIGINT) AS versions, min(ingested_at) AS first_loaded,
       max(ingested_at) AS last_loaded, count(DISTINCT coalesce(qty, chr(0))) > 1 AS qty_changed,
       count(DISTINCT coalesce(category, chr(0))) > 1 AS category_changed
FROM reports GROUP BY report_id HAVING count(DISTINCT ingested_at) > 1
"""
