"""Parse exchange rates from the rate service's JSON responses.

A 'day' response looks like {"date": "2017-01-06", "rates": {"BRL": 3.4}}, where the date is the
last business day on or before the requested date. A 'range' response looks like
{"rates": {"2017-01-02": {"BRL": 3.4}, "2017-01-03": {"BRL": 3.5}}}.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.domain import QUOTE_CURRENCY
from ordermill.functions.parsing import DAY, RATE

# With VARIANT, one malformed entry cannot affect the others, and numbers are exact to 38 digits.
_BODY_SCHEMA = "date string, rates map<string, variant>, _corrupt_record string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def _with_parsed_entries(responses: DataFrame) -> DataFrame:
    """Add `_valid` (whether the payload is valid JSON) and `_entries` (day and rate strings)."""
    # from_json stops after the first value, so wrap the payload in an array to catch trailing text.
    is_single_value = F.expr("json_array_length('[' || payload || ',0]') <=> 2")
    parsed = responses.withColumn(
        "_body", F.from_json("payload", _BODY_SCHEMA, _STRICT_JSON)
    )
    parsed = parsed.withColumn(
        "_valid",
        is_single_value & F.expr("_body IS NOT NULL AND _body._corrupt_record IS NULL"),
    )

    day_entries = F.expr(
        f"array(struct(_body.date AS day, string(_body.rates['{QUOTE_CURRENCY}']) AS rate))"
    )
    range_entries = F.transform(
        F.map_entries("_body.rates"),
        lambda entry: F.struct(
            entry["key"].alias("day"),
            F.try_variant_get(entry["value"], f"$.{QUOTE_CURRENCY}", "string").alias(
                "rate"
            ),
        ),
    )
    entries = F.when(F.expr("_valid AND request_kind = 'day'"), day_entries).when(
        F.expr("_valid AND request_kind = 'range'"), range_entries
    )
    return parsed.withColumn("_entries", entries)


def parse_rates(responses: DataFrame) -> DataFrame:
    """Return one row per parseable rate, with all response columns except the payload.

    `rate` is the number as a string and `brl_per_usd` is its value to six decimal places. Quoted
    numbers are accepted, since rates are landed as strings anyway.
    """
    return (
        _with_parsed_entries(responses)
        .select(
            *responses.columns, F.posexplode("_entries").alias("entry_number", "_entry")
        )
        .withColumns(
            {
                "rate_date": DAY.read("_entry.day"),
                "rate": F.col("_entry.rate"),
                "brl_per_usd": RATE.read("_entry.rate"),
            }
        )
        .dropna(subset=["rate_date", "brl_per_usd"])
        .drop("payload", "_entry")
    )


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that contain no parseable rate, with a `reason` column."""
    is_parseable = (
        f"{DAY.sql('entry.day')} IS NOT NULL AND {RATE.sql('entry.rate')} IS NOT NULL"
    )
    reason = F.expr(f"""CASE WHEN exists(_entries, entry -> {is_parseable}) THEN NULL
                 WHEN request_kind NOT IN ('day', 'range') THEN 'unknown_kind'
                 WHEN coalesce(payload, '') = '' THEN 'empty_body'
                 WHEN NOT _valid THEN 'malformed_body'
                 ELSE 'no_rate' END AS reason""")
    return (
        _with_parsed_entries(responses)
        .select(*responses.columns, reason)
        .dropna(subset="reason")
    )
