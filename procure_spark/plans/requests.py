"""Check the requests that start a run, such as ``{"processes": [{"process": "GRN"}]}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    posexplode_outer,
    regexp_replace,
    substr,
    when,
)

from procure_spark.domains import DOMAINS, Domain, domain_named
from procure_spark.functions.rows import pushdown_barrier
from procure_spark.plans.increment import SCHEDULED_ROW_LIMIT, run_increment
from procure_spark.session import create_local_dataframe
from procure_spark.sources.changes import ChangeSource
from procure_spark.sources.lake import Lake

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Spark returns any JSON value as text, so a string containing a serialized object looks like an
# object. To tell them apart, every string (including keys) gets this prefix before parsing.
_MARKER = "_"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def validate_requests(
    requests: DataFrame, domains: Sequence[Domain] = DOMAINS
) -> DataFrame:
    """Validate each request's ``payload``, returning one row per entry with a 1-based ``position``.

    An entry's status is ``'accepted'`` if it exactly matches a name in ``domains``, otherwise
    ``'invalid_process'``. A request without entries yields one row at position 0: ``'empty'`` if
    its list is empty, or ``'malformed'`` if it is not a JSON object with a list of processes. For
    duplicate JSON keys, the last value is used.
    """
    prefixed = regexp_replace("payload", _JSON_STRING, f'"{_MARKER}$1"')
    entries = when(
        _is_single_json_value(prefixed),
        _get_json_field(prefixed, "processes", "array<string>"),
    )
    exploded = requests.select(
        "request_id", pushdown_barrier(entries).alias("entries")
    ).select(
        "request_id",
        col("entries").isNull().alias("malformed"),
        posexplode_outer("entries").alias("index", "entry"),
    )
    process = _get_json_field(col("entry"), "process", "string")
    is_known = process.isin([_MARKER + d.name for d in domains])
    domain = when(is_known, substr(process, lit(len(_MARKER) + 1)))
    status = (
        when(col("malformed"), "malformed")
        .when(col("index").isNull(), "empty")
        .when(domain.isNull(), "invalid_process")
        .otherwise("accepted")
    )
    return exploded.select(
        "request_id",
        coalesce(col("index") + 1, lit(0)).alias("position"),
        domain.alias("domain"),
        status.alias("status"),
    )


def parse_requested_domains(
    spark: SparkSession, payload: str, domains: Sequence[Domain] = DOMAINS
) -> list[str]:
    """Return the requested domain names in order. Raise ``ValueError`` on any validation error."""
    request = create_local_dataframe(
        spark, [(1, payload)], "request_id bigint, payload string"
    )
    entries = sorted(validate_requests(request, domains).collect())
    errors = [entry for entry in entries if entry.status not in ("accepted", "empty")]
    if errors:
        raise ValueError(
            f"refused request: {errors[0].status} at entry {errors[0].position}"
        )
    return [entry.domain for entry in entries if entry.domain]


def run_request(
    lake: Lake,
    source: ChangeSource,
    payload: str,
    domains: Sequence[Domain] = DOMAINS,
    row_limit: int | None = SCHEDULED_ROW_LIMIT,
) -> DataFrame:
    """Validate a request, run the requested feeds and return the run report."""
    names = parse_requested_domains(lake.spark, payload, domains)
    return run_increment(
        lake, source, [domain_named(name, domains) for name in names], row_limit
    )


def _get_json_field(text: Column, name: str, data_type: str) -> Column:
    """Extract a JSON field; null if the text is not an object or the field has the wrong type."""
    return from_json(text, f"{_MARKER}{name} {data_type}", _STRICT_JSON_OPTIONS)[
        _MARKER + name
    ]


def _is_single_json_value(text: Column) -> Column:
    """Check that the text is exactly one JSON value, with no trailing content.

    Spark's parser ignores anything after the first value. Trailing content cannot be valid in both
    an array and an object, so the text must parse when wrapped in each.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(lit(prefix), text, lit(suffix))
        return from_json(wrapped, "value string, fault string", _STRICT_JSON_OPTIONS)[
            "fault"
        ].isNull()

    return parses_when_wrapped('{"value":[', "]}") & parses_when_wrapped(
        '{"value":', "}"
    )
