"""The end-to-end refresh: sources -> bronze -> gold and quarantine.

Steps, each of which replaces what it writes, so the whole refresh can be
rerun after a stop at any point without cleanup:

1. land the four sources in ``layer_bronze`` (typed, audited);
2. compute the daily metrics from the landed tables and store them once as
   candidates (ids are random, so they are fixed by writing them);
3. publish the clean dates as gold and the failing ones, with sorted reasons,
   as quarantine, both in one release (see :mod:`seamline.releases`), so that
   readers never see one of them new beside the other old.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.operators.quality import with_reasons
from seamline.operators.weather import (
    HTTP_OK, body_schema, daily_weather_from_landed, flatten_body, latest_weather,
)
from seamline.plans import metrics
from seamline.plans.weather import district_latest
from seamline.sources import files, jdbc
from seamline.sources.http import Transport, fetch_responses, urllib_transport
from seamline.releases import Releases
from seamline.warehouse import BRONZE, GOLD, Warehouse, normalize_types, with_audit

BRONZE_SENSORS = "file_csv_equipement_sensor"
BRONZE_LOGS = "mysql_coal_mining_production_logs"
BRONZE_MINES = "mysql_coal_mining_mines"
BRONZE_WEATHER = "api_daily_weather"

GOLD_TABLE = f"{GOLD}.daily_production_metrics"
QUARANTINE_TABLE = f"{GOLD}.fail_daily_production_metrics"
RELEASES_TABLE = f"{GOLD}.daily_production_metrics_releases"
FETCHED_TABLE = f"{BRONZE}.api_weather_responses"
FETCH_FAILURES_TABLE = f"{BRONZE}.api_weather_failures"
FETCHES_TABLE = f"{BRONZE}.api_weather_fetches"
CANDIDATE_TABLE = f"{GOLD}.daily_production_metrics_candidates"


def weather_landing(responses: DataFrame) -> DataFrame:
    """Responses with the body replaced by one column per top-level member.

    The members are those found in the bodies; one that is named like a column
    of the response gets the prefix ``body_``.
    """
    own = ["request_id", "site_id", "fetched_at", "status"]
    schema = body_schema(responses)
    body = flatten_body(F.col("body"), schema)
    return responses.select(*own, *[
        body.getField(name).alias(f"body_{name}" if name.lower() in own else name) for name in schema.names])


def bronze_sources(sensors: DataFrame, logs: DataFrame, mines: DataFrame,
                   responses: DataFrame) -> dict[str, DataFrame]:
    """The four extracted sources under their bronze table names."""
    return {
        BRONZE_SENSORS: sensors,
        BRONZE_LOGS: logs,
        BRONZE_MINES: mines,
        BRONZE_WEATHER: weather_landing(responses),
    }


def candidates_from_bronze(wh: Warehouse, sites: DataFrame) -> DataFrame:
    logs = wh.table(f"{BRONZE}.{BRONZE_LOGS}")
    sensors = wh.table(f"{BRONZE}.{BRONZE_SENSORS}")
    weather = daily_weather_from_landed(wh.table(f"{BRONZE}.{BRONZE_WEATHER}"))
    return metrics.daily_metrics(logs, sensors, weather, sites)


def releases(wh: Warehouse, name: str = RELEASES_TABLE) -> Releases:
    """The releases of gold and quarantine."""
    return Releases(wh, name, {"gold": metrics.GOLD_COLUMNS, "quarantine": metrics.QUARANTINE_COLUMNS})


def publish_checked(wh: Warehouse, candidates: DataFrame, published: Releases | None = None) -> Releases:
    """Split stored candidates by the gold rules and publish both parts at once."""
    published = published or releases(wh)
    published.publish({"gold": metrics.clean(candidates), "quarantine": metrics.quarantine(candidates)})
    if published.name == RELEASES_TABLE:
        published.create_views({"gold": GOLD_TABLE, "quarantine": QUARANTINE_TABLE})
    return published


def release_history(published: Releases) -> DataFrame:
    """Every date of every release, with the part that holds it and whether the release is the current one."""
    current, rows = published.current(), []
    for number in published.stored():
        for part in published.parts:
            rows.append(published.read(part, number).select(
                F.lit(number).alias("version"), "date", F.lit(number == current).alias("current"),
                F.lit(part).alias("table_name"), *metrics.METRIC_COLUMNS[1:]))
    return reduce(DataFrame.unionByName, rows)


def refresh_steps(wh: Warehouse, sources: dict[str, DataFrame],
                  sites: DataFrame, published: Releases | None = None) -> list[tuple[str, Callable[[], None]]]:
    """The refresh as ordered, individually rerunnable steps."""
    steps: list[tuple[str, Callable[[], None]]] = []
    for table, df in sources.items():
        steps.append((f"land {table}", lambda t=table, d=df: wh.ingest({t: d})))
    steps.append(("stage candidates", lambda: wh.replace(CANDIDATE_TABLE, candidates_from_bronze(wh, sites))))
    steps.append(("publish gold and quarantine", lambda: publish_checked(wh, wh.table(CANDIDATE_TABLE), published)))
    return steps


def full_refresh(wh: Warehouse, sources: dict[str, DataFrame], sites: DataFrame,
                 published: Releases | None = None) -> DataFrame:
    """Run every refresh step in order and return the published gold table."""
    for _, step in refresh_steps(wh, sources, sites, published):
        step()
    return (published or releases(wh)).read("gold")


def fetch_weather(wh: Warehouse, requests: DataFrame, transport: Transport = urllib_transport,
                  partitions: int | None = None) -> DataFrame:
    """Call the weather service for ``requests`` and land every response once.

    Responses get a ``request_id``; those that failed are also listed, with
    status and error, in a table of their own.
    """
    fetched = fetch_responses(requests, transport, partitions=partitions)
    wh.replace(FETCHED_TABLE, fetched.select(F.xxhash64(F.uuid()).alias("request_id"), "*"))
    landed = wh.table(FETCHED_TABLE)
    failed = ~F.col("status").eqNullSafe(HTTP_OK)
    wh.replace(FETCH_FAILURES_TABLE, landed.where(failed).select(
        "request_id", "site_id", "url", "fetched_at", "status", "error"))
    return landed


def fetch_unanswered(wh: Warehouse, requests: DataFrame, transport: Transport = urllib_transport, most_calls: int = 3,
                     first_wait: float = 1.0, calls_at_once: int = 4, table: str = FETCHES_TABLE) -> str:
    """Call the weather service for those ``requests`` that no earlier run has got an answer for.

    What each run gets is landed once, under the run's name, which is returned.
    """
    if wh.exists(table):
        answered = wh.spark.table(table).where(F.col("status") == HTTP_OK).select("site_id", "url")
        requests = requests.join(answered, ["site_id", "url"], "left_anti")
    run = uuid.uuid4().hex
    wh.append_once(table, run, fetch_responses(requests, transport, partitions=calls_at_once, most_calls=max(2, most_calls),
                                               first_wait=first_wait))
    return run


def fetch_report(wh: Warehouse, requests: DataFrame, runs: list[str], table: str = FETCHES_TABLE) -> DataFrame:
    """Per request: the calls of each run, as ``calls_1`` and so on, and the status of the last one.

    A status other than 200 means that the request is still open.
    """
    calls = [F.coalesce(F.sum(F.when(F.col("_batch") == run, F.col("calls"))), F.lit(0)).cast("int").alias(f"calls_{n}")
             for n, run in enumerate(runs, 1)]
    landed = requests.select("site_id", "url").join(wh.spark.table(table), ["site_id", "url"], "left")
    return landed.groupBy("site_id", "url").agg(*calls, F.max_by("status", "fetched_at").alias("status"))


def recover_quarantined(wh: Warehouse, published: Releases, responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Land new weather ``responses`` and move the quarantined dates that they complete to gold.

    Returns the dates that were in quarantine, whether they have left it, their
    rain class and the rules that they still break.  Other dates stay as they are.
    """
    bronze = f"{BRONZE}.{BRONZE_WEATHER}"
    new = with_audit(normalize_types(weather_landing(responses)))
    present = {c.lower(): c for c in new.columns}
    earlier = wh.table(bronze)
    wh.publish(bronze, earlier.unionByName(new.select(*[
        (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in earlier.schema])))
    weather = district_latest(latest_weather(daily_weather_from_landed(wh.table(bronze))), sites)
    held = published.read("quarantine")
    checked = held.drop("weather_impact", "reasons").join(weather.select("date", "weather_impact"), "date", "left")
    report = f"{published.name}_recovery"
    wh.publish(report, with_reasons(checked, metrics.GOLD_RULES))
    checked, free = wh.table(report), F.size("reasons") == 0
    published.publish({"gold": published.read("gold").unionByName(checked.where(free).select(*metrics.GOLD_COLUMNS)),
                       "quarantine": checked.where(~free)})
    return checked.select("date", free.alias("recovered"), "weather_impact", "reasons")


def land_checked_csv(wh: Warehouse, path: str, table: str, rejected: str) -> DataFrame:
    """Land the sound lines of a sensor export in ``table`` and the damaged ones in ``rejected``; returns both."""
    # The file is parsed once, into a table of all its lines.
    wh.publish(f"{table}_lines", files.read_checked_sensor_csv(wh.spark, path))
    lines = wh.table(f"{table}_lines")
    wh.publish(table, lines.where("damage is null").drop("damage", "line"))
    wh.publish(rejected, lines.where("damage is not null").select("damage", "line"))
    return wh.table(table).unionByName(wh.table(rejected), allowMissingColumns=True)


def refresh_from_sources(wh: Warehouse, sensor_csv: str, database: str, requests: DataFrame, sites: DataFrame,
                         transport: Transport = urllib_transport, properties: Mapping[str, str] | None = None,
                         read_tasks: int = 8, calls_at_once: int = 4) -> DataFrame:
    """The full refresh from the sensor CSV export, the operations database and the weather service.

    ``database`` is a JDBC URL with the tables ``production_logs``, read in
    ``read_tasks`` ranges of ``log_id``, and ``mines``.
    """
    sources = bronze_sources(
        files.read_sensor_csv(wh.spark, sensor_csv),
        jdbc.read_table_ranges(wh.spark, database, "production_logs", "log_id", read_tasks, properties),
        jdbc.read_query(wh.spark, database, "select * from mines", properties),
        fetch_weather(wh, requests, transport, calls_at_once))
    return full_refresh(wh, sources, sites)


def merge_refresh(wh: Warehouse, candidates: DataFrame) -> DataFrame:
    """Merge recomputed daily metrics into gold and quarantine by date.

    Recomputed clean dates replace or enter gold and leave the quarantine;
    recomputed failing dates replace or enter the quarantine and leave
    gold; dates not recomputed stay as they are.
    """
    wh.replace(CANDIDATE_TABLE, candidates)
    staged, published = wh.table(CANDIDATE_TABLE), releases(wh)
    checked = {"gold": metrics.clean(staged), "quarantine": metrics.quarantine(staged)}
    published.publish({part: published.read(part).join(staged.select("date"), "date", "left_anti").unionByName(rows)
                       for part, rows in checked.items()})
    return published.read("gold")
