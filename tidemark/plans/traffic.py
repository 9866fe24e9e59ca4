"""Route traffic analysis over monthly city-pair traffic and monthly seat capacity.

``city_pair_traffic`` has one row per month, home port and foreign port with
passengers, freight and mail in each direction; ``flight_seats`` has flights and seats
per month, airline, city pair, direction and route. Months are ``Mon-yy`` labels.
Exact repeated rows (re-sent data) count once wherever the analysis says so.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.months import month_from_label
from tidemark.functions.numeric import round_half_even, safe_ratio
from tidemark.operators.broadcast import with_scalars
from tidemark.operators.merge import KeyedTable
from tidemark.plans.common import report_sections
from tidemark.session import new_work_dir
from tidemark.sources.sinks import write_table
from tidemark.sources.tables import read_csv_table, read_table, source_position

TRAFFIC_COLUMNS = [
    "month_label", "home_port", "foreign_port", "country", "passengers_in", "passengers_out",
    "freight_in", "freight_out", "mail_in", "mail_out", "passengers_total", "year", "month_num",
]
SEAT_COLUMNS = [
    "month_label", "in_out", "home_city", "foreign_city", "airline", "route", "port_country",
    "stops", "all_flights", "max_seats", "year", "month_num",
]
MEASURES = [("passenger", "passengers"), ("freight", "freight"), ("mail", "mail")]

TRAFFIC_TYPES = {
    "month_label": "string", "home_port": "string", "foreign_port": "string", "country": "string",
    "passengers_in": "long", "passengers_out": "long", "freight_in": "double", "freight_out": "double",
    "mail_in": "double", "mail_out": "double", "passengers_total": "long", "year": "long", "month_num": "long",
}
SEAT_TYPES = {
    "month_label": "string", "in_out": "string", "home_city": "string", "foreign_city": "string",
    "airline": "string", "route": "string", "port_country": "string", "stops": "long", "all_flights": "long",
    "max_seats": "long", "year": "long", "month_num": "long",
}

# Column headers of the published monthly CSV files and the names used here.
TRAFFIC_CSV_HEADERS = {
    "Month": "month_label", "AustralianPort": "home_port", "ForeignPort": "foreign_port", "Country": "country",
    "Passengers_In": "passengers_in", "Freight_In_(tonnes)": "freight_in", "Mail_In_(tonnes)": "mail_in",
    "Passengers_Out": "passengers_out", "Freight_Out_(tonnes)": "freight_out", "Mail_Out_(tonnes)": "mail_out",
    "Passengers_Total": "passengers_total", "Year": "year", "Month_num": "month_num",
}
SEAT_CSV_HEADERS = {
    "Month": "month_label", "In_Out": "in_out", "Australian_City": "home_city", "International_City": "foreign_city",
    "Airline": "airline", "Route": "route", "Port_Country": "port_country", "Stops": "stops",
    "All_Flights": "all_flights", "Max_Seats": "max_seats", "Year": "year", "Month_num": "month_num",
}

TRAFFIC_KEY = ["month_label", "home_port", "foreign_port"]
SEAT_KEY = ["month_label", "airline", "home_city", "foreign_city", "in_out", "route"]


def _typed(raw: DataFrame, types: dict[str, str]) -> dict[str, Column]:
    """The columns of ``types`` from columns of text; year and month number come from the month label when absent."""
    month = month_from_label(F.col("month_label"))
    derived = {"year": F.year(month), "month_num": F.month(month)}
    cols = {}
    for name, kind in types.items():
        value = F.col(name) if name in raw.columns else derived.get(name, F.lit(None))
        cols[name] = value.cast(kind) if kind == "string" else value.try_cast(kind)
    return cols


def _typed_csv(spark: SparkSession, path: str, headers: dict[str, str], types: dict[str, str]) -> DataFrame:
    raw = read_csv_table(spark, path, rename=headers)
    return raw.select(*[value.alias(name) for name, value in _typed(raw, types).items()])


def _import_csv(spark: SparkSession, csv_path: str, out_path: str, headers: dict[str, str], types: dict[str, str]) -> DataFrame:
    raw = read_csv_table(spark, csv_path, rename=headers)
    typed = _typed(raw, types)
    readable = month_from_label(F.col("month_label")).isNotNull()
    for name in set(types) & set(raw.columns):
        empty = F.trim(F.coalesce(name, F.lit(""))) == ""
        readable = readable & (empty | typed[name].isNotNull())
    table = raw.select(
        *[value.alias(name) for name, value in typed.items()],
        F.when(~readable, F.struct(*[name for name in types if name in raw.columns])).alias("raw"),
        F.when(readable, "accepted").otherwise("quarantine").alias("status"))
    write_table(table, out_path, partition_by=["status"])
    return spark.read.schema(table.schema).parquet(out_path).where("status = 'accepted'").select(*types)


def read_traffic_csv(spark: SparkSession, path: str) -> DataFrame:
    """Monthly city-pair traffic from the published CSV layout, in the table's names and types.

    Every field is read as text (no inference pass) and cast; a value that does not
    parse becomes null, so use ``import_traffic_csv`` where it must be found again. Year and month number come from the month label when absent.
    """
    return _typed_csv(spark, path, TRAFFIC_CSV_HEADERS, TRAFFIC_TYPES)


def read_seats_csv(spark: SparkSession, path: str) -> DataFrame:
    """Monthly seat capacity from the published CSV layout, in the table's names and types."""
    return _typed_csv(spark, path, SEAT_CSV_HEADERS, SEAT_TYPES)


def import_traffic_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Write the published CSV of city-pair traffic as a typed table; return its readable rows.

    A row is readable if its month label is, and every number that it gives; a number may be left empty.
    Readable rows go under ``status=accepted`` and the others under ``status=quarantine``, with their
    fields as they were in ``raw``.
    """
    return _import_csv(spark, csv_path, out_path, TRAFFIC_CSV_HEADERS, TRAFFIC_TYPES)


def import_seats_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """The same as ``import_traffic_csv`` for the published CSV of seat capacity."""
    return _import_csv(spark, csv_path, out_path, SEAT_CSV_HEADERS, SEAT_TYPES)


def _direction(inbound: Column, outbound: Column) -> Column:
    """``IN`` if inbound is larger, ``OUT`` if smaller, else ``SAME``; a missing side is ``SAME``."""
    missing = inbound.isNull() | outbound.isNull() | F.isnan(inbound) | F.isnan(outbound)
    return F.when(missing, "SAME").when(inbound > outbound, "IN").when(inbound < outbound, "OUT").otherwise("SAME")


def flow_direction(traffic: DataFrame) -> DataFrame:
    """Each distinct city-pair month labelled ``IN``/``OUT``/``SAME`` for passengers,
    freight and mail."""
    rows = traffic.select(*TRAFFIC_COLUMNS).distinct()
    return rows.select(
        "month_label", "home_port", "foreign_port", "country",
        *[_direction(F.col(f"{m}_in"), F.col(f"{m}_out")).alias(f"{label}_in_out") for label, m in MEASURES],
    )


def direction_counts(traffic: DataFrame) -> DataFrame:
    """Per home port, distinct rows labelled ``IN`` and ``OUT`` for each measure.

    The de-duplication shuffles on whole rows and the per-port count is then combined
    map-side, so a port holding most rows is not funnelled into one task.
    """
    labelled = traffic.select(*TRAFFIC_COLUMNS).distinct().select(
        "home_port", *[_direction(F.col(f"{m}_in"), F.col(f"{m}_out")).alias(label) for label, m in MEASURES]
    )
    counts = []
    for label, _ in MEASURES:
        counts.append(F.count_if(F.col(label) == "IN").alias(f"{label}_in_count"))
        counts.append(F.count_if(F.col(label) == "OUT").alias(f"{label}_out_count"))
    return labelled.groupBy("home_port").agg(*counts)


def normalize_month_labels(*tables: DataFrame) -> DataFrame:
    """Every distinct month label of the given tables with its calendar month."""
    labels = tables[0].select("month_label")
    for t in tables[1:]:
        labels = labels.unionByName(t.select("month_label"))
    return labels.distinct().withColumn("month", month_from_label(F.col("month_label")))


def monthly_country_averages(traffic: DataFrame) -> DataFrame:
    """Per country, each measure summed (nulls as 0) and divided by the inclusive number
    of calendar months from the first to the last month of the whole table, so months
    without rows count as zero; rounded to two places."""
    rows = traffic.select(*TRAFFIC_COLUMNS).distinct()
    # Repeats cannot move the first or last month, so the span reads only the labels.
    months = traffic.select(month_from_label(F.col("month_label")).alias("month"))
    span = months.agg((F.months_between(F.max("month"), F.min("month")).cast("long") + 1).alias("span"))
    cols = [f"{m}_{d}" for _, m in MEASURES for d in ("in", "out")]
    sums = rows.groupBy("country").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in cols])
    return with_scalars(sums, span).select(
        "country", *[round_half_even(F.col(c).cast("double") / F.col("span"), 2).alias(f"{c}_avg") for c in cols]
    )


def port_seasonality(traffic: DataFrame) -> DataFrame:
    """Per home port and calendar month (1-12): passengers carried that month, averaged over
    every year in which that calendar month lies within the table's span, so a month
    without rows counts as zero. Rounded to two places. Shows each port's seasonal demand.
    """
    rows = traffic.select(*TRAFFIC_COLUMNS).distinct().withColumn("month", month_from_label(F.col("month_label")))
    months = traffic.select(month_from_label(F.col("month_label")).alias("month"))
    bounds = months.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    sums = rows.where(F.col("month").isNotNull()).groupBy(
        "home_port", F.month("month").alias("calendar_month")
    ).agg(F.sum("passengers_total").alias("passengers"))
    m = F.col("calendar_month")
    years = (
        F.year("last_month") - F.year("first_month") + 1
        - F.when(m < F.month("first_month"), 1).otherwise(0)
        - F.when(m > F.month("last_month"), 1).otherwise(0)
    )
    return with_scalars(sums, bounds).select(
        "home_port", m.cast("int").alias("calendar_month"),
        round_half_even(F.col("passengers").cast("double") / years, 2).alias("avg_passengers"),
    )


def multi_port_markets(traffic: DataFrame, k: int | None = 5) -> DataFrame:
    """Countries by the number of (home port, month) groups that reached more than one of
    their foreign ports with outbound passengers; the top k, ties by country."""
    groups = (
        traffic.where(F.col("passengers_out") > 0)
        .groupBy("home_port", "country", "month_label")
        .agg(F.count_distinct("foreign_port").alias("ports"))
        .where(F.col("ports") > 1)
    )
    counts = groups.groupBy("country").agg(F.count(F.lit(1)).alias("multi_port_count"))
    ordered = counts.orderBy(F.col("multi_port_count").desc(), F.col("country").asc())
    return ordered.limit(k) if k is not None else ordered


def orient_seat_routes(seats: DataFrame) -> DataFrame:
    """Distinct seat rows in source order with ``source_city`` and ``destination_city``:
    ``I`` flies foreign to home, anything else (null included) home to foreign.

    The source position is taken at the scan; a repeated row keeps its first position.
    """
    positioned = seats.select(*SEAT_COLUMNS, source_position(seats).alias("pos"))
    first = positioned.groupBy(*SEAT_COLUMNS).agg(F.min("pos").alias("pos"))
    inbound = F.coalesce(F.col("in_out") == "I", F.lit(False))
    return first.orderBy("pos").select(
        *SEAT_COLUMNS,
        F.when(inbound, F.col("foreign_city")).otherwise(F.col("home_city")).alias("source_city"),
        F.when(inbound, F.col("home_city")).otherwise(F.col("foreign_city")).alias("destination_city"),
    )


def _route_ends() -> list[Column]:
    route = F.col("route")
    return [
        F.substring_index(route, "-", 1).alias("city1"),
        F.when(F.instr(route, "-") > 0, F.substring_index(route, "-", -1)).alias("city2"),
    ]


def nonstop_routes(seats: DataFrame) -> DataFrame:
    """Distinct nonstop seat rows with the route's first and last stop code."""
    rows = seats.where(F.col("stops") == 0).select(*SEAT_COLUMNS).distinct()
    return rows.select("airline", "month_label", "year", "month_num", *_route_ends(), "route", "max_seats")


def route_competition(seats: DataFrame) -> DataFrame:
    """Per month and directed nonstop route: distinct airlines and total seats."""
    rows = seats.where((F.col("stops") == 0) & (F.instr("route", "-") > 0)).select(*SEAT_COLUMNS).distinct()
    return rows.select("month_label", "airline", "max_seats", *_route_ends()).groupBy(
        "month_label", "city1", "city2"
    ).agg(F.count_distinct("airline").alias("airlines"), F.sum("max_seats").alias("max_seats"))


def airline_route_share(seats: DataFrame) -> DataFrame:
    """Per month, directed nonstop route and airline: seats offered and the airline's
    share of all seats on that route that month.

    The route total is a window over the per-airline rows of one route-month, so each
    window partition holds at most one row per airline.
    """
    rows = seats.where((F.col("stops") == 0) & (F.instr("route", "-") > 0)).select(*SEAT_COLUMNS).distinct()
    per_airline = rows.select("month_label", "airline", "max_seats", *_route_ends()).groupBy(
        "month_label", "city1", "city2", "airline"
    ).agg(F.sum("max_seats").alias("max_seats"))
    route_total = F.sum("max_seats").over(Window.partitionBy("month_label", "city1", "city2"))
    return per_airline.withColumn("share", safe_ratio(F.col("max_seats"), route_total))


def _demand_by_port(traffic: DataFrame, seats: DataFrame) -> DataFrame:
    demand = (
        traffic.select(*TRAFFIC_COLUMNS).distinct()
        .groupBy("month_label", "home_port").agg(F.sum("passengers_total").alias("passengers"))
    )
    capacity = (
        seats.select(*SEAT_COLUMNS).distinct()
        .groupBy("month_label", F.col("home_city").alias("home_port")).agg(F.sum("max_seats").alias("max_seats"))
    )
    return demand.join(capacity, ["month_label", "home_port"]).withColumn(
        "month", month_from_label(F.col("month_label"))
    )


def demand_vs_capacity_by_port(traffic: DataFrame, seats: DataFrame) -> DataFrame:
    """Passengers against seats per month and home port present in both tables.

    Both sides are aggregated before the join, so only one row per (month, port)
    meets the other side.
    """
    return _demand_by_port(traffic, seats).select("month", "home_port", "passengers", "max_seats")


def demand_vs_capacity(traffic: DataFrame, seats: DataFrame) -> DataFrame:
    """Passengers against seats per month, over ports present in both tables that month."""
    return _demand_by_port(traffic, seats).groupBy("month").agg(
        F.sum("passengers").cast("long").alias("passengers"), F.sum("max_seats").cast("long").alias("max_seats")
    )


def route_load_factor(passengers: DataFrame, seats: DataFrame) -> DataFrame:
    """Per month and directed nonstop route: passengers carried, seats offered and their ratio.

    Exact repeated rows count once in each table. Routes found in only one of them are left out,
    and the ratio is null without seats.
    """
    route = ["month_label", "route"]
    carried = passengers.distinct().groupBy(*route).agg(F.sum("passengers").alias("passengers"))
    nonstop = seats.select(*SEAT_COLUMNS).distinct().where((F.col("stops") == 0) & F.col("route").contains("-"))
    offered = nonstop.groupBy(*route).agg(F.sum("max_seats").alias("max_seats"))
    return carried.join(offered, route).select(
        *route, "passengers", "max_seats", F.try_divide("passengers", "max_seats").alias("load_factor"))


def city_pair_market_report(traffic: DataFrame, seats: DataFrame) -> DataFrame:
    """Per year and city pair: passengers, their change on the calendar year before, seats and airlines.

    Exact repeated rows count once. Pairs found in only one table have nulls for the other, and
    the change is null unless both years have passengers.
    """
    pair = ["year", "home_port", "foreign_port"]
    carried = traffic.select(*TRAFFIC_COLUMNS).distinct().groupBy(*pair).agg(F.sum("passengers_total").alias("passengers"))
    offered = (
        seats.select(*SEAT_COLUMNS).distinct()
        .groupBy("year", F.col("home_city").alias("home_port"), F.col("foreign_city").alias("foreign_port"))
        .agg(F.sum("max_seats").alias("max_seats"), F.count_distinct("airline").alias("airlines"))
    )
    by_year = Window.partitionBy("home_port", "foreign_port").orderBy("year")  # one row a year
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("passengers").over(by_year))
    return carried.join(offered, pair, "full").select(
        *pair, "passengers", (F.col("passengers") - before).alias("passengers_change"), "max_seats", "airlines")


# ---- ingest and upserts ---------------------------------------------------------------------


QUARANTINE = "status=quarantine"


def ingest_monthly(raw: DataFrame, columns: list[str], out_path: str) -> DataFrame:
    """Collapse exact repeats, add ``month`` and write the clean table with its quarantine.

    One pass writes both: rows whose label can be read go under ``status=clean`` and the
    others, with their raw values and a null month, under ``status=quarantine``. Returns
    the clean table as written.
    """
    rows = raw.select(*columns).distinct().withColumn("month", month_from_label(F.col("month_label")))
    status = F.when(F.col("month").isNull(), "quarantine").otherwise("clean")
    table = rows.select("month", *columns, status.alias("status"))
    write_table(table, out_path, partition_by=["status"])
    # With the schema given, a table without a clean row reads as empty.
    return raw.sparkSession.read.schema(table.schema).parquet(out_path).where("status = 'clean'").select("month", *columns)


def delivery_batches(files: list[str], files_per_batch: int = 100) -> list[list[str]]:
    """Group the files of a table, in name order, into deliveries of ``files_per_batch`` files;
    each delivery is applied as one batch. Names may be URL-encoded, as Spark lists them."""
    ordered = sorted(unquote(file) for file in files)
    return [ordered[i:i + files_per_batch] for i in range(0, len(ordered), files_per_batch)]


def merge_revisions(spark: SparkSession, batches: list[list[str]], columns: list[str], keys: list[str],
                    target_path: str) -> DataFrame:
    """Apply each delivery (a list of files) in turn to a keyed target; within a delivery
    the row latest in file order wins a key. Returns the target."""
    target = KeyedTable(spark, target_path, keys)
    for number, files in enumerate(batches):
        _merge_rows(target, spark.read.parquet(*files), columns, number)
    return target.read([*columns])


def merge_all_revisions(scan: DataFrame, columns: list[str], keys: list[str], target_path: str) -> DataFrame:
    """Apply all files of a table at once to a keyed target; the row latest in file order wins a key.
    The scan itself tells the order, so the files are never listed outside Spark."""
    target = KeyedTable(scan.sparkSession, target_path, keys)
    _merge_rows(target, scan, columns, 0)
    return target.read([*columns])


def _merge_rows(target: KeyedTable, scan: DataFrame, columns: list[str], number: int) -> None:
    target.merge(scan.select(*columns, source_position(scan).alias("pos")), number, order="pos")


# ---- whole jobs over a folder of tables -------------------------------------------------------


def _traffic(spark, root):
    return read_table(spark, root, "city_pair_traffic")


def _seats(spark, root):
    return read_table(spark, root, "flight_seats")


def run_flow_direction(spark, root):
    """Each distinct city-pair month labelled ``IN``/``OUT``/``SAME`` for passengers, freight and
    mail. Reads its input from the tables in ``root``.
    """
    return flow_direction(_traffic(spark, root))


def run_direction_counts(spark, root):
    """Per home port, distinct rows labelled ``IN`` and ``OUT`` for each measure. Reads its input
    from the tables in ``root``.
    """
    return direction_counts(_traffic(spark, root))


def run_normalize_month_labels(spark, root):
    """Every distinct month label of the given tables with its calendar month. Reads its input from
    the tables in ``root``.
    """
    return normalize_month_labels(_traffic(spark, root), _seats(spark, root))


def run_monthly_country_averages(spark, root):
    """Per country, each measure summed (nulls as 0) and divided by the inclusive number of
    calendar months from the first to the last month of the whole table, so months without rows
    count as zero; rounded to two places. Reads its input from the tables in ``root``.
    """
    return monthly_country_averages(_traffic(spark, root))


def run_port_seasonality(spark, root):
    """Average passengers per home port and calendar month. Reads its input from the tables in ``root``."""
    return port_seasonality(_traffic(spark, root))


def run_multi_port_markets(spark, root, k: int = 5):
    """Countries by the number of (home port, month) groups that reached more than one of their
    foreign ports with outbound passengers; the top k, ties by country. Reads its input from the
    tables in ``root``.
    """
    return multi_port_markets(_traffic(spark, root), k)


def run_orient_seat_routes(spark, root):
    """Distinct seat rows in source order with ``source_city`` and ``destination_city``: ``I``
    flies foreign to home, anything else (null included) home to foreign. Reads its input from
    the tables in ``root``.
    """
    return orient_seat_routes(_seats(spark, root))


def run_nonstop_routes(spark, root):
    """Distinct nonstop seat rows with the route's first and last stop code. Reads its input from
    the tables in ``root``.
    """
    return nonstop_routes(_seats(spark, root))


def run_route_competition(spark, root):
    """Per month and directed nonstop route: distinct airlines and total seats. Reads its input
    from the tables in ``root``.
    """
    return route_competition(_seats(spark, root))


def run_airline_route_share(spark, root):
    """Per month, directed nonstop route and airline: seats offered and the airline's share of all
    seats on that route that month. Reads its input from the tables in ``root``.
    """
    return airline_route_share(_seats(spark, root))


def run_route_load_factor(spark, root):
    """Passengers carried against seats offered per month and nonstop route. Reads its input from
    the tables in ``root``.
    """
    return route_load_factor(read_table(spark, root, "route_passengers"), _seats(spark, root))


def run_city_pair_market_report(spark, root):
    """How well each city pair is served from year to year. Reads its input from the tables in ``root``."""
    return city_pair_market_report(_traffic(spark, root), _seats(spark, root))


def run_demand_vs_capacity(spark, root):
    """Passengers against seats per month, over ports present in both tables that month. Reads its
    input from the tables in ``root``.
    """
    return demand_vs_capacity(_traffic(spark, root), _seats(spark, root))


def run_demand_vs_capacity_by_port(spark, root):
    """Passengers against seats per month and home port present in both tables. Reads its input
    from the tables in ``root``.
    """
    return demand_vs_capacity_by_port(_traffic(spark, root), _seats(spark, root))


def run_ingest_city_pair_traffic(spark, root):
    """Writes the de-duplicated traffic table with calendar months, plus a quarantine, to a fresh
    folder. Reads its input from the tables in ``root``.
    """
    return ingest_monthly(_traffic(spark, root), TRAFFIC_COLUMNS, new_work_dir(spark, "traffic-ingest"))


def run_ingest_flight_seats(spark, root):
    """Writes the de-duplicated seats table with calendar months, plus a quarantine, to a fresh
    folder. Reads its input from the tables in ``root``.
    """
    return ingest_monthly(_seats(spark, root), SEAT_COLUMNS, new_work_dir(spark, "seats-ingest"))


def run_merge_traffic_revisions(spark, root):
    """Upserts the traffic table's files into a keyed target; latest row per (month, city
    pair) wins. Reads its input from the tables in ``root``.
    """
    return merge_all_revisions(_traffic(spark, root), TRAFFIC_COLUMNS, TRAFFIC_KEY, new_work_dir(spark, "traffic-target"))


def run_merge_seat_revisions(spark, root):
    """Upserts the seat table's files into a keyed target; latest row per seat key wins. Reads
    its input from the tables in ``root``.
    """
    return merge_all_revisions(_seats(spark, root), SEAT_COLUMNS, SEAT_KEY, new_work_dir(spark, "seats-target"))


def route_traffic(traffic: DataFrame, seats: DataFrame) -> DataFrame:
    """The route-traffic analysis in one job: flow directions and their counts per port,
    monthly country averages, multi-port markets, oriented and nonstop seat routes,
    route competition and monthly demand against capacity, as ``(section, record)`` rows."""
    return report_sections({
        "flow_direction": flow_direction(traffic),
        "direction_counts": direction_counts(traffic),
        "monthly_country_averages": monthly_country_averages(traffic),
        "multi_port_markets": multi_port_markets(traffic),
        "orient_seat_routes": orient_seat_routes(seats),
        "nonstop_routes": nonstop_routes(seats),
        "route_competition": route_competition(seats),
        "demand_vs_capacity": demand_vs_capacity(traffic, seats),
    })


def run_route_traffic_notebook(spark, root):
    """The route-traffic analysis in one job, as (section, record) rows. Reads its input from the
    tables in ``root``.
    """
    return route_traffic(_traffic(spark, root), _seats(spark, root))


# ---- reference SQL (DuckDB) over the raw tables ------------------------------------------

_MONTH_SQL = """
  CASE WHEN regexp_full_match(month_label, '[A-Za-z]{3}-[0-9]{2}')
        AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                          lower(substr(month_label, 1, 3))) IS NOT NULL
  THEN make_date(CASE WHEN substr(month_label, 5, 2)::INT > 24 THEN 1900 ELSE 2000 END + substr(month_label, 5, 2)::INT,
                 list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                               lower(substr(month_label, 1, 3))), 1) END"""

_DIR = "CASE WHEN {a} > {b} THEN 'IN' WHEN {a} < {b} THEN 'OUT' ELSE 'SAME' END"

_T = "(SELECT DISTINCT * FROM city_pair_traffic)"
_S = "(SELECT DISTINCT * FROM flight_seats)"

FLOW_DIRECTION_SQL = f"""
SELECT month_label, home_port, foreign_port, country,
       {_DIR.format(a='passengers_in', b='passengers_out')} AS passenger_in_out,
       {_DIR.format(a='freight_in', b='freight_out')} AS freight_in_out,
       {_DIR.format(a='mail_in', b='mail_out')} AS mail_in_out
FROM {_T}"""

DIRECTION_COUNTS_SQL = f"""
SELECT home_port,
  count_if(passengers_in > passengers_out)::BIGINT AS passenger_in_count,
  count_if(passengers_in < passengers_out)::BIGINT AS passenger_out_count,
  count_if(freight_in > freight_out)::BIGINT AS freight_in_count,
  count_if(freight_in < freight_out)::BIGINT AS freight_out_count,
  count_if(mail_in > mail_out)::BIGINT AS mail_in_count,
  count_if(mail_in < mail_out)::BIGINT AS mail_out_count
FROM {_T} GROUP BY home_port"""

NORMALIZE_MONTH_LABELS_SQL = f"""
SELECT month_label, {_MONTH_SQL} AS month FROM (
  SELECT month_label FROM city_pair_traffic UNION SELECT month_label FROM flight_seats)"""

MONTHLY_COUNTRY_AVERAGES_SQL = f"""
WITH t AS (SELECT *, {_MONTH_SQL} AS month FROM {_T}),
span AS (SELECT (date_diff('month', min(month), max(month)) + 1) AS span FROM t)
SELECT country,
  round_even(coalesce(sum(passengers_in), 0) / (SELECT span FROM span) * 100, 0) / 100 AS passengers_in_avg,
  round_even(coalesce(sum(passengers_out), 0) / (SELECT span FROM span) * 100, 0) / 100 AS passengers_out_avg,
  round_even(coalesce(sum(freight_in), 0) / (SELECT span FROM span) * 100, 0) / 100 AS freight_in_avg,
  round_even(coalesce(sum(freight_out), 0) / (SELECT span FROM span) * 100, 0) / 100 AS freight_out_avg,
  round_even(coalesce(sum(mail_in), 0) / (SELECT span FROM span) * 100, 0) / 100 AS mail_in_avg,
  round_even(coalesce(sum(mail_out), 0) / (SELECT span FROM span) * 100, 0) / 100 AS mail_out_avg
FROM t GROUP BY country"""

PORT_SEASONALITY_SQL = f"""
WITH t AS (SELECT *, {_MONTH_SQL} AS month FROM {_T}),
b AS (SELECT min(month) AS f, max(month) AS l FROM t),
s AS (SELECT home_port, month(month) AS m, sum(passengers_total) AS p FROM t WHERE month IS NOT NULL GROUP BY ALL)
SELECT home_port, m::INTEGER AS calendar_month,
       round_even(p / (year(b.l) - year(b.f) + 1 - CASE WHEN m < month(b.f) THEN 1 ELSE 0 END
                       - CASE WHEN m > month(b.l) THEN 1 ELSE 0 END) * 100, 0) / 100 AS avg_passengers
FROM s, b"""

MULTI_PORT_MARKETS_SQL = """
SELECT country, count(*)::BIGINT AS multi_port_count FROM (
  SELECT home_port, country, month_label FROM city_pair_traffic WHERE passengers_out > 0
  GROUP BY ALL HAVING count(DISTINCT foreign_port) > 1)
GROUP BY country ORDER BY multi_port_count DESC, country LIMIT 5"""

ORIENT_SEAT_ROUTES_SQL = f"""
SELECT *, CASE WHEN in_out = 'I' THEN foreign_city ELSE home_city END AS source_city,
          CASE WHEN in_out = 'I' THEN home_city ELSE foreign_city END AS destination_city
FROM {_S}"""

NONSTOP_ROUTES_SQL = f"""
SELECT airline, month_label, year, month_num, split_part(route, '-', 1) AS city1,
       CASE WHEN strpos(route, '-') > 0 THEN reverse(split_part(reverse(route), '-', 1)) END AS city2,
       route, max_seats
FROM {_S} WHERE stops = 0"""

ROUTE_COMPETITION_SQL = f"""
SELECT month_label, split_part(route, '-', 1) AS city1, reverse(split_part(reverse(route), '-', 1)) AS city2,
       count(DISTINCT airline)::BIGINT AS airlines, sum(max_seats)::BIGINT AS max_seats
FROM {_S} WHERE stops = 0 AND strpos(route, '-') > 0 GROUP BY ALL"""

AIRLINE_ROUTE_SHARE_SQL = f"""
WITH a AS (
  SELECT month_label, split_part(route, '-', 1) AS city1, reverse(split_part(reverse(route), '-', 1)) AS city2,
         airline, sum(max_seats)::BIGINT AS max_seats
  FROM {_S} WHERE stops = 0 AND strpos(route, '-') > 0 GROUP BY ALL)
SELECT *, CASE WHEN sum(max_seats) OVER (PARTITION BY month_label, city1, city2) = 0 THEN NULL
               ELSE max_seats / sum(max_seats) OVER (PARTITION BY month_label, city1, city2) END AS share
FROM a"""

_DEMAND_SQL = f"""
WITH d AS (SELECT month_label, home_port, sum(passengers_total) AS passengers FROM {_T} GROUP BY ALL),
c AS (SELECT month_label, home_city AS home_port, sum(max_seats) AS max_seats FROM {_S} GROUP BY ALL),
j AS (SELECT {_MONTH_SQL} AS month, home_port, passengers, max_seats FROM d JOIN c USING (month_label, home_port))"""

DEMAND_VS_CAPACITY_BY_PORT_SQL = _DEMAND_SQL + """
SELECT month, home_port, passengers::BIGINT AS passengers, max_seats::BIGINT AS max_seats FROM j"""

DEMAND_VS_CAPACITY_SQL = _DEMAND_SQL + """
SELECT month, sum(passengers)::BIGINT AS passengers, sum(max_seats)::BIGINT AS max_seats FROM j GROUP BY month"""

INGEST_CITY_PAIR_TRAFFIC_SQL = f"""
SELECT * FROM (SELECT {_MONTH_SQL} AS month, * FROM {_T}) WHERE month IS NOT NULL"""

INGEST_FLIGHT_SEATS_SQL = f"""
SELECT * FROM (SELECT {_MONTH_SQL} AS month, * FROM {_S}) WHERE month IS NOT NULL"""

MERGE_TRAFFIC_REVISIONS_SQL = """
SELECT * EXCLUDE (pos) FROM (
  SELECT *, row_number() OVER () AS pos FROM city_pair_traffic)
QUALIFY row_number() OVER (PARTITION BY month_label, home_port, foreign_port ORDER BY pos DESC) = 1"""

MERGE_SEAT_REVISIONS_SQL = """
SELECT * EXCLUDE (pos) FROM (
  SELECT *, row_number() OVER () AS pos FROM flight_seats)
QUALIFY row_number() OVER (PARTITION BY month_label, airline, home_city, foreign_city, in_out, route
                           ORDER BY pos DESC) = 1"""

ROUTE_LOAD_FACTOR_SQL = f"""
WITH p AS (SELECT month_label, route, sum(passengers)::BIGINT AS passengers
           FROM (SELECT DISTINCT * FROM route_passengers) GROUP BY ALL),
s AS (SELECT month_label, route, sum(max_seats)::BIGINT AS max_seats
      FROM {_S} WHERE stops = 0 AND contains(route, '-') GROUP BY ALL)
SELECT month_label, route, passengers, max_seats,
       CASE WHEN max_seats <> 0 THEN passengers / max_seats END AS load_factor
FROM p JOIN s USING (month_label, route)"""

CITY_PAIR_MARKET_REPORT_SQL = f"""
WITH p AS (SELECT year, home_port, foreign_port, sum(passengers_total)::BIGINT AS passengers FROM {_T} GROUP BY ALL),
s AS (SELECT year, home_city AS home_port, foreign_city AS foreign_port, sum(max_seats)::BIGINT AS max_seats,
             count(DISTINCT airline)::BIGINT AS airlines FROM {_S} GROUP BY ALL)
SELECT year, home_port, foreign_port, p.passengers, p.passengers - b.passengers AS passengers_change, max_seats, airlines
FROM p FULL JOIN s USING (year, home_port, foreign_port)
LEFT JOIN (SELECT year + 1 AS year, home_port, foreign_port, passengers FROM p) b USING (year, home_port, foreign_port)"""
