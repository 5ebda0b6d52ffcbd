"""End-to-end warehouse loads: from landed extracts to bronze, silver and gold tables.

``initial_load`` builds every table from empty out of the newest extracts.
``incremental_load`` applies each extract time as one load, in extract-time
order, on top of the state the previous load committed:

* every load writes a complete new version of each table into its own folder
  (``<root>/loads/<n>/<table>``), never touching earlier versions;
* the load is committed by appending one row to the load log
  (``<root>/_load_log``) only after all its tables are written, so a load
  commits whole or not at all;
* a restart reads the log, resumes from the last committed load, and skips
  extract times already applied; an extract time older than the last
  committed load is refused;
* an extract time is loaded only once all sources have landed it, so a late
  table is waited for and never taken for deleted rows;
* the log keeps how many rows of each source a load has seen.  Nothing in a
  landed table says that an extract is whole, so if rows of a committed extract
  land later, the next run stops instead of leaving them out;
* tables changed between loads (``replace_tables``) are written beside the old
  ones and take their place together, by one row in ``<root>/_replaced``.

``load_while_landing`` replays how extracts came in: every load runs as soon as
its own and all earlier extracts are complete.
"""

from __future__ import annotations

import datetime as dt
import itertools
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.columns import ntz
from ledgerline.operators.history import CREATED, UPDATED, current, scd2_from_extracts, scd2_merge, scd2_start, with_history_ids
from ledgerline.operators.type1 import LOAD_TIME, scd1_start, scd1_upsert
from ledgerline.plans import gold
from ledgerline.plans.bronze import layer_schemas
from ledgerline.session import run_concurrently, scratch_path
from ledgerline.sources.files import write_table
from ledgerline.sources.landed import extract_rows, latest_extract, read_landed
from ledgerline.sources.paths import path_exists
from ledgerline.specs import EXTRACTED_AT, LANDED_AT

GOLD_TABLES = ["dim_calendar", "dim_geography", "dim_customer", "dim_address", "dim_order", "dim_product",
               "dim_product_category", "fact_sales", "fact_sales_detail", "fact_shipping", "fact_product"]
TABLES = [s.silver for s in specs.SOURCES] + GOLD_TABLES


def _counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, int(df.count())) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def check_unique(df: DataFrame, keys: list[str], name: str) -> None:
    if df.groupBy(*keys).count().filter("count > 1").limit(1).count():
        raise ValueError(f"{name}: key {keys} is not unique")


def check_resolvable(fact: DataFrame, column: str, dim: DataFrame, dim_key: str, name: str) -> None:
    used = fact.select(column).filter(F.col(column).isNotNull()).distinct()
    if used.join(dim.select(F.col(dim_key).alias(column)), column, "left_anti").limit(1).count():
        raise ValueError(f"{name}.{column} points at no row of its dimension")


def initial_load(spark: SparkSession, landed_root: str, warehouse_root: str) -> DataFrame:
    """Build bronze, silver and gold from empty out of the newest extracts, as one load."""
    t = gold.Loads(spark, landed_root, latest_only=True).load_time()
    schemas = layer_schemas(spark, landed_root)
    run_concurrently({name: lambda path=f"{warehouse_root}/{layer}/{name}", schema=schema: write_table(spark.createDataFrame([], schema), path)
                      for layer in ("silver", "gold") for name, schema in schemas[layer].items()})

    def bronze_copy(spec):
        newest = latest_extract(read_landed(spark, landed_root, spec), spec.keys).drop(EXTRACTED_AT)
        return lambda: write_table(newest, f"{warehouse_root}/bronze/{spec.name}")

    bronze = run_concurrently({spec.name: bronze_copy(spec) for spec in specs.SOURCES})
    # Every later step reads the written bronze copies: the landed tables are scanned and deduplicated once.
    loads = gold.Loads(spark, landed_root, at=t, first_load=t, snapshots=bronze)
    for spec in specs.SOURCES:
        loads.rows(spec.name)  # build the shared row definitions before threads use them

    def silver_build(spec):
        def build():
            rows = loads.rows(spec.name).withColumnRenamed(LOAD_TIME, EXTRACTED_AT)
            history = with_history_ids(scd2_from_extracts(rows, spec.silver_keys, spec.silver_values), spec.silver_keys)
            return write_table(history, f"{warehouse_root}/silver/{spec.silver}")
        return build

    silver = run_concurrently({spec.silver: silver_build(spec) for spec in specs.SOURCES})
    dim_builds = {
        "dim_geography": gold.dim_geography, "dim_customer": gold.dim_customer, "dim_address": gold.dim_address,
        "dim_order": gold.dim_order, "dim_product": gold.dim_product, "dim_product_category": gold.dim_product_category,
    }
    dims_out = run_concurrently({n: (lambda n=n, build=build: write_table(build(loads), f"{warehouse_root}/gold/{n}"))
                                 for n, build in dim_builds.items()})
    dims = gold.Dims(dims_out["dim_customer"], dims_out["dim_geography"], dims_out["dim_address"], dims_out["dim_order"],
                     dims_out["dim_product"])
    fact_builds = {
        "fact_sales": lambda: gold.fact_sales(loads, dims.customer, dims.geography),
        "fact_sales_detail": lambda: gold.fact_sales_detail(loads, dims),
        "fact_shipping": lambda: gold.fact_shipping(loads, dims.order, dims.address),
        "fact_product": lambda: gold.fact_product(loads, dims.product),
    }
    facts = run_concurrently({n: (lambda n=n, build=build: write_table(build(), f"{warehouse_root}/gold/{n}"))
                              for n, build in fact_builds.items()})
    calendar = write_table(gold.dim_calendar(spark, t), f"{warehouse_root}/gold/dim_calendar")
    check_star({"dim_calendar": calendar, **dims_out, **facts})
    tables = {**silver, "dim_calendar": calendar, **dims_out, **facts}
    return _counts(spark, {n: tables[n] for n in TABLES})


# Key of each dimension and fact, and the dimension that each fact key points at.
UNIQUE_KEYS = {"dim_calendar": ["_tf_dim_calendar_id"], "dim_customer": ["cust_customer_id"], "dim_geography": ["geo_address_id"],
               "dim_address": ["addr_address_id"], "dim_order": ["order_order_id"], "dim_product": ["prod_product_id"],
               "dim_product_category": ["prod_product_id"], "fact_sales": gold.LINE_KEYS, "fact_sales_detail": gold.LINE_KEYS,
               "fact_shipping": ["sales_order_id"], "fact_product": ["product_id", "_tf_dim_calendar_id"]}
KEY_OWNERS = {"_tf_dim_calendar_id": "dim_calendar", "_tf_dim_customer_id": "dim_customer", "_tf_dim_geography_id": "dim_geography",
              "_tf_dim_address_id": "dim_address", "_tf_dim_order_id": "dim_order", "_tf_dim_product_id": "dim_product"}


def check_star(tables: dict[str, DataFrame]) -> None:
    """Stop when a dimension or fact repeats a key, or a fact key points at no dimension row."""
    checks = {name: lambda name=name, keys=keys: check_unique(tables[name], keys, name) for name, keys in UNIQUE_KEYS.items()}
    for name in (n for n in tables if n.startswith("fact_")):
        for column in set(tables[name].columns) & set(KEY_OWNERS):
            checks[name, column] = lambda name=name, column=column: check_resolvable(tables[name], column, tables[KEY_OWNERS[column]], column, name)
    run_concurrently(checks)


def run_warehouse_initial_load(spark: SparkSession, root: str) -> DataFrame:
    return initial_load(spark, root, scratch_path(spark, "warehouse"))


# ---------------------------------------------------------------- incremental
# ``landed_rows`` and ``open_versions`` count, per source, the extract's rows as landed and its different keys.
LOG_SCHEMA = ("load_number int, load_time timestamp_ntz, committed_at timestamp_ntz, landed_rows map<string, bigint>, "
              "open_versions map<string, bigint>, fact_rows bigint")


def _log_path(root: str) -> str:
    return f"{root}/_load_log"


def committed_loads(spark: SparkSession, warehouse_root: str) -> list:
    """The load log in order; empty before the first load."""
    if not path_exists(spark, _log_path(warehouse_root)):
        return []
    return spark.read.schema(LOG_SCHEMA).parquet(_log_path(warehouse_root)).orderBy("load_number").collect()


def landings(spark: SparkSession, landed_root: str) -> list:
    """Per source and extract time: when its last row landed (``landed_at``) and how many have (``rows``)."""
    counts = [read_landed(spark, landed_root, spec).groupBy(EXTRACTED_AT).agg(F.max(LANDED_AT).alias(LANDED_AT), F.count(F.lit(1)).alias("rows"))
              .select(F.lit(spec.name).alias("source"), EXTRACTED_AT, LANDED_AT, "rows") for spec in specs.SOURCES]
    return reduce(DataFrame.unionByName, counts).where(F.col(EXTRACTED_AT).isNotNull()).collect()


def _check_committed(spark: SparkSession, landed_root: str, log: list, landed: list) -> None:
    """Stop when rows of a committed extract have landed since; copies of rows already loaded are harmless."""
    loads = {r.load_time: r for r in log}
    for now in landed:
        load = loads.get(now.extracted_at)
        if load is None or now.rows <= load.landed_rows[now.source]:
            continue
        spec = specs.BY_NAME[now.source]
        keys = read_landed(spark, landed_root, spec).where(F.col(EXTRACTED_AT) == ntz(now.extracted_at)).select(*spec.keys).distinct().count()
        if keys != load.open_versions[now.source]:
            raise ValueError(f"{spec.landed}: the extract of {now.extracted_at} had {load.open_versions[now.source]} keys when it was loaded and has {keys} now")


def apply_load(spark: SparkSession, landed_root: str, warehouse_root: str, t, number: int, previous: dict[str, DataFrame] | None, first_load) -> None:
    """Build every table after the load at ``t`` from the previous version and write them to load folder ``number``."""
    out = f"{warehouse_root}/loads/{number}"

    def extract(spec):
        landed = read_landed(spark, landed_root, spec).filter(F.col(EXTRACTED_AT) == ntz(t)).repartition(*spec.keys)
        return lambda: write_table(extract_rows(landed, spec.keys).drop(EXTRACTED_AT), scratch_path(spark, spec.name))

    # Histories, dimensions and facts all read these copies: each extract is deduplicated once.
    extracts = run_concurrently({spec.name: extract(spec) for spec in specs.SOURCES})
    loads = gold.Loads(spark, landed_root, at=t, first_load=first_load, snapshots=extracts)

    def prev(name):
        return previous[name] if previous else None

    for spec in specs.SOURCES:
        loads.rows(spec.name)  # build the shared row definitions before threads use them

    def silver_load(spec):
        def run():
            snap = loads.rows(spec.name).drop(LOAD_TIME)
            old = prev(spec.silver)
            if old is None:
                new = scd2_start(snap, spec.silver_keys, spec.silver_values, t)
            else:
                # the snapshot is deduplicated on its key, so it needs no second uniqueness pass
                new = scd2_merge(old, snap, spec.silver_keys, spec.silver_values, t, validate=False)
            return write_table(new, f"{out}/{spec.silver}")
        return run

    def finish_for(name):
        old = prev(name)

        def upsert(staged, keys, values, id_col):
            if old is None:
                return scd1_start(staged, keys, values, id_col, t)
            return scd1_upsert(old, staged.drop(LOAD_TIME), keys, values, id_col, t)
        return upsert

    dim_builds = {
        "dim_geography": gold.dim_geography, "dim_customer": gold.dim_customer, "dim_address": gold.dim_address,
        "dim_order": gold.dim_order, "dim_product": gold.dim_product, "dim_product_category": gold.dim_product_category,
    }
    built = run_concurrently({spec.silver: silver_load(spec) for spec in specs.SOURCES} | {
        n: (lambda n=n, build=build: write_table(build(loads, finish_for(n)), f"{out}/{n}")) for n, build in dim_builds.items()
    })
    dims_out = {n: built[n] for n in dim_builds}
    dims = gold.Dims(dims_out["dim_customer"], dims_out["dim_geography"], dims_out["dim_address"], dims_out["dim_order"],
                     dims_out["dim_product"])
    lines = write_table(gold.order_lines(loads, dims), scratch_path(spark, "order_lines"))
    fact_builds = {
        "fact_sales": lambda: gold.fact_sales(loads, dims.customer, dims.geography, finish_for("fact_sales"), lines),
        "fact_sales_detail": lambda: gold.fact_sales_detail(loads, dims, finish_for("fact_sales_detail"), lines),
        "fact_shipping": lambda: gold.fact_shipping(loads, dims.order, dims.address, finish_for("fact_shipping")),
        "fact_product": lambda: gold.fact_product(loads, dims.product, finish_for("fact_product")),
    }
    facts = run_concurrently({n: (lambda n=n, build=build: write_table(build(), f"{out}/{n}")) for n, build in fact_builds.items()})
    cal = prev("dim_calendar")
    calendar = write_table(cal if cal is not None else gold.dim_calendar(spark, first_load), f"{out}/dim_calendar")
    check_star({"dim_calendar": calendar, **dims_out, **facts})


def incremental_load(spark: SparkSession, landed_root: str, warehouse_root: str, stop_after: int | None = None) -> DataFrame:
    """Apply every not yet committed extract time in order; return row counts of the final tables."""
    apply_landed(spark, landed_root, warehouse_root, stop_after)
    return _counts(spark, load_tables(spark, warehouse_root))


def apply_landed(spark: SparkSession, landed_root: str, warehouse_root: str, stop_after: int | None = None, now=None) -> None:
    """Apply every extract time that is complete and not yet committed, in order.

    ``now`` replays a moment of the past: an extract whose last row landed later
    counts as missing.  Constraint inference is switched off while loads are
    planned: on wide merge plans (a full outer join feeding many conditional
    columns) it grows exponentially and adds nothing, as every filter here is
    already explicit.
    """
    key = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        _apply_landed(spark, landed_root, warehouse_root, stop_after, now)
    finally:
        spark.conf.set(key, before)


def _apply_landed(spark: SparkSession, landed_root: str, warehouse_root: str, stop_after: int | None, now) -> None:
    log = committed_loads(spark, warehouse_root)
    last = log[-1].load_time if log else None
    seen = [r for r in landings(spark, landed_root) if now is None or r.landed_at <= now]
    _check_committed(spark, landed_root, log, seen)
    rows: dict = {}
    for r in seen:
        rows.setdefault(r.extracted_at, {})[r.source] = r.rows
    unseen = sorted(set(rows) - {r.load_time for r in log})
    refused = [t for t in unseen if last is not None and t < last]
    if refused:
        raise ValueError(f"extracts older than the last committed load {last} are refused: {refused}")
    # A load waits until every source has landed: a missing extract would look like deleted rows.
    pending = list(itertools.takewhile(lambda t: len(rows[t]) == len(specs.SOURCES), unseen))
    if not log and not pending:
        raise ValueError(f"no extract time has landed for all sources yet; landed so far: {unseen}")
    first_load = log[0].load_time if log else pending[0]
    number = log[-1].load_number if log else 0
    for t in pending[:stop_after]:
        previous = load_tables(spark, warehouse_root) if number else None
        number += 1
        apply_load(spark, landed_root, warehouse_root, t, number, previous, first_load)
        written = f"{warehouse_root}/loads/{number}"
        opened = reduce(DataFrame.unionByName, [current(spark.read.parquet(f"{written}/{s.silver}")).agg(F.lit(s.name).alias("source"), F.count(F.lit(1)).alias("n"))
                                                for s in specs.SOURCES]).collect()
        record = (number, t, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), rows[t], {r.source: r.n for r in opened},
                  spark.read.parquet(f"{written}/fact_sales").count())
        spark.createDataFrame([record], LOG_SCHEMA).write.mode("append").parquet(_log_path(warehouse_root))  # the commit point


def load_tables(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The tables of the last committed load."""
    number = committed_loads(spark, warehouse_root)[-1].load_number
    paths = {n: f"{warehouse_root}/loads/{number}/{n}" for n in TABLES}
    if path_exists(spark, f"{warehouse_root}/_replaced"):
        replaced = spark.read.schema(REPLACED_SCHEMA).parquet(f"{warehouse_root}/_replaced").where(F.col("load_number") == number)
        for change in replaced.orderBy("change_number").collect():
            paths |= {n: f"{warehouse_root}/{folder}" for n, folder in change.folders.items()}
    return {n: spark.read.parquet(path) for n, path in paths.items()}


REPLACED_SCHEMA = "load_number int, change_number int, folders map<string, string>"


def replace_tables(spark: SparkSession, warehouse_root: str, changed: dict[str, DataFrame]) -> None:
    """Put changed tables in the place of those of the last committed load, all at once."""
    number, log = committed_loads(spark, warehouse_root)[-1].load_number, f"{warehouse_root}/_replaced"
    earlier = spark.read.schema(REPLACED_SCHEMA).parquet(log).count() if path_exists(spark, log) else 0
    # A folder of its own for each try: what a stopped run left is never read.
    folders = {name: f"loads/{number}/replaced/{uuid.uuid4().hex[:12]}/{name}" for name in changed}
    for name, table in changed.items():
        table.write.parquet(f"{warehouse_root}/{folders[name]}")
    spark.createDataFrame([(number, earlier + 1, folders)], REPLACED_SCHEMA).write.mode("append").parquet(log)  # the commit point


def run_warehouse_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    return incremental_load(spark, root, scratch_path(spark, "warehouse"))


# ---------------------------------------------------------------- loading while extracts land
def loading_schedule(landed: list) -> list[tuple]:
    """Per extract time: when all sources had landed it, and when it and all earlier ones were complete (None: not yet)."""
    by_time: dict = {}
    for r in landed:
        by_time.setdefault(r.extracted_at, []).append(r.landed_at)
    schedule, ready = [], dt.datetime.min
    for t, moments in sorted(by_time.items()):
        complete = max(moments) if len(moments) == len(specs.SOURCES) else None
        ready = max(ready, complete) if ready and complete else None
        schedule.append((t, complete, ready))
    return schedule


def load_while_landing(spark: SparkSession, landed_root: str, warehouse_root: str) -> DataFrame:
    """Load each extract time at the moment it could first be loaded, as a scheduler watching the landing zone would.

    Returns a row per extract time: ``load_time``, ``complete_at``, ``loaded_at``, and the open history
    versions and sales fact rows right after that load.  A stopped run resumes after its last committed load.
    """
    schedule = loading_schedule(landings(spark, landed_root))
    done = {r.load_time for r in committed_loads(spark, warehouse_root)}
    for moment in sorted({ready for t, _, ready in schedule if ready and t not in done}):
        apply_landed(spark, landed_root, warehouse_root, now=moment)
    loads = {r.load_time: (sum(r.open_versions.values()), r.fact_rows) for r in committed_loads(spark, warehouse_root)}
    return spark.createDataFrame([(*entry, *loads.get(entry[0], (None, None))) for entry in schedule],
                                 "load_time timestamp_ntz, complete_at timestamp_ntz, loaded_at timestamp_ntz, open_versions bigint, fact_rows bigint")


def run_warehouse_load_while_landing(spark: SparkSession, root: str) -> DataFrame:
    return load_while_landing(spark, root, scratch_path(spark, "warehouse"))


# ---------------------------------------------------------------- what a load changed
def load_effects(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Rows that the last committed load inserted, updated (in histories: closed) and left alone, per table but the calendar."""
    t = ntz(committed_loads(spark, warehouse_root)[-1].load_time)
    new, touched = F.col(CREATED) == t, F.col(UPDATED) == t
    count = lambda cond, name: F.count_if(cond).alias(name)
    effects = [table.agg(F.lit(name).alias("table_name"), count(new, "inserted"), count(~new & touched, "updated"), count(~new & ~touched, "unchanged"))
               for name, table in load_tables(spark, warehouse_root).items() if name != "dim_calendar"]
    return reduce(DataFrame.unionByName, effects)
