"""Decode Alpha Vantage JSON responses, which contain daily bars or an error/rate-limit notice."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.arrays import bind, size_or_zero
from barsmith.functions.json_text import (
    parse_json_object,
    deduplicate_entries,
    get_last_member,
    get_string_member,
    parse_typed_entries,
)
from barsmith.functions.parsing import NAN_SPELLINGS, parse_date, truncate_volume
from barsmith.operators.decode.payloads import (
    EMPTY,
    MALFORMED,
    THROTTLED,
    VENDOR_ERROR,
    Field,
    cell_validation_result,
    number_fields,
    validation_result,
    with_typed_rows,
    with_validation_result,
)
from barsmith.operators.keyed import lookup_table
from barsmith.schemas import OHLC
from barsmith.sources.scratch import materialize

# Top-level keys in the vendor's response.
ERROR_KEY = "Error Message"
THROTTLE_KEYS = ("Note", "Information")
SERIES_KEYS = ("Time Series (Daily)", "Time Series (Digital Currency Daily)")

# Keys in a daily record, mapped to the default used when the key is missing.
DAY_KEYS = {
    "1. open": None,
    "2. high": None,
    "3. low": None,
    "4. close": None,
    "5. adjusted close": None,
    "6. volume": "0",
    "7. dividend amount": "0",
    "8. split coefficient": "1",
}
VOLUME_KEY = "6. volume"

FIELDS = (
    Field("trade_date", parse_date),
    *number_fields(*OHLC, "adj_close"),
    Field("volume", truncate_volume),
    *number_fields("dividend", "split_coeff"),
)

# Join key between an API call and its retry.
CALL_KEY = ("vendor_symbol", "ingest_seq")

# Error detail for the only rejection that a later payload can still resolve.
AWAITING_RETRY = "no retry has landed"


def is_throttled() -> Column:
    """Check if ``body`` is a JSON object with a rate-limit notice and no error. Never null."""
    body = F.col("body")
    # Prefilter by substring to skip parsing most bodies. Either key could be Unicode-escaped.
    markers = [*(f'"{key}"' for key in THROTTLE_KEYS), "\\u"]
    has_marker = reduce(or_, map(body.contains, markers))

    def is_throttle_notice(keys: Column) -> Column:
        has_throttle_key = F.arrays_overlap(keys, F.lit(list(THROTTLE_KEYS)))
        return has_throttle_key & ~F.array_contains(keys, ERROR_KEY)

    return F.when(
        has_marker & bind(F.map_keys(parse_json_object(body)), is_throttle_notice), True
    ).otherwise(False)


def series_key(members: Column) -> Column:
    """Return the first key in ``SERIES_KEYS`` with a non-empty value in ``members``."""

    def is_non_empty(key: Column) -> Column:
        return ~get_last_member(members, key).isin("", "{}", "[]")

    return F.get(F.filter(F.lit(list(SERIES_KEYS)), is_non_empty), 0)


def choose_series(responses: DataFrame) -> DataFrame:
    """Return one row per first attempt, with the ``series`` to decode or a failure ``notice``.

    A throttled call uses its first retry, identified by ``retry_id``. Response bodies are read
    and classified once. After that, only throttled calls and retries are shuffled.
    """
    classified = materialize(
        _classify(responses.filter("attempt IN (1, 2)")), "responses"
    )
    retries = lookup_table(
        classified.filter("attempt = 2"),
        CALL_KEY,
        F.min("response_id").alias("retry_id"),
        F.min_by("retry_series", "response_id").alias("series"),
    )
    first_attempts = classified.filter("attempt = 1").drop("attempt", "retry_series")
    was_throttled = F.col("notice").eqNullSafe(THROTTLED)
    throttled_with_retries = (
        first_attempts.filter(was_throttled)
        .drop("series")
        .join(retries, list(CALL_KEY), "left")
        .withColumn("notice", F.when(F.isnull("series"), THROTTLED))
    )
    return first_attempts.filter(~was_throttled).unionByName(
        throttled_with_retries, allowMissingColumns=True
    )


def _classify(responses: DataFrame) -> DataFrame:
    """Extract each response's notice and series, keeping retries separate for column pruning."""
    body, members, entries, key = map(
        F.col, ("body", "members", "entries", "series_key")
    )
    notice = (
        F.when(F.isnull(members), MALFORMED)
        .when(F.map_contains_key(members, ERROR_KEY), VENDOR_ERROR)
        .when(
            F.arrays_overlap(F.map_keys(members), F.lit(list(THROTTLE_KEYS))), THROTTLED
        )
    )
    note, information = (get_string_member(entries, name) for name in THROTTLE_KEYS)
    message = F.when(
        F.col("notice") == VENDOR_ERROR, get_string_member(entries, ERROR_KEY)
    ).otherwise(F.when(note != "", note).otherwise(information))
    # A JSON string can be mistaken for a series only if it has escapes. Requoting prevents that.
    needs_typed_parse = F.isnotnull("notice") | body.contains("\\")
    quoted_string = F.concat(F.lit('"'), get_string_member(entries, key), F.lit('"'))
    return (
        responses.withColumn("members", parse_json_object(body))
        .withColumns({"notice": notice, "series_key": series_key(members)})
        .withColumn("entries", F.when(needs_typed_parse, parse_typed_entries(body)))
        .withColumn("text", F.coalesce(quoted_string, get_last_member(members, key)))
        .select(
            "response_id",
            *CALL_KEY,
            "attempt",
            "notice",
            message.alias("message"),
            F.when(F.col("attempt") == 1, F.col("text")).alias("series"),
            F.when(F.col("attempt") == 2, F.col("text")).alias("retry_series"),
        )
    )


def decode_json_responses(responses: DataFrame) -> DataFrame:
    """Decode each call into the standard payload columns plus ``retry_id``. Ignores HTTP status."""
    notice = F.col("notice")
    message = F.col("message")
    payloads = (
        choose_series(responses)
        .withColumnRenamed("response_id", "payload_id")
        .withColumn("days", F.when(F.isnull(notice), _days(F.col("series"))))
        .withColumn("texts", F.transform("days", _day_cells))
    )
    retry_detail = F.when(F.isnull("retry_id"), AWAITING_RETRY).otherwise(
        "the retry has no series either"
    )
    is_malformed_series = (size_or_zero("days") == 0) | F.exists(
        "days", lambda day: F.isnull(day.value)
    )
    rejection = (
        F.when(
            notice == MALFORMED,
            validation_result(MALFORMED, "the body is not one JSON object"),
        )
        .when(
            notice == VENDOR_ERROR,
            validation_result(VENDOR_ERROR, "the vendor reports an error", message),
        )
        .when(notice == THROTTLED, validation_result(THROTTLED, retry_detail, message))
        .when(F.isnull("series"), validation_result(EMPTY, "the body has no series"))
        .when(
            is_malformed_series,
            validation_result(MALFORMED, "the series does not map dates to objects"),
        )
        .otherwise(_bad_cell_result())
    )
    return with_validation_result(
        with_typed_rows(payloads, FIELDS), rejection, "retry_id"
    )


def _days(series: Column) -> Column:
    """Parse a series into ``(date, members)`` entries; ``members`` is null for non-objects."""

    def parse_day(day: Column) -> Column:
        members = F.when(~day.is_string, parse_json_object(day.value))
        return F.struct(day.key.alias("key"), members.alias("value"))

    # A single parse is enough unless a day's value is not an object. In that case, parse each
    # entry separately, since a later entry for the same date may override the invalid one.
    fast_path_entries = F.map_entries(
        F.from_json(series, "map<string,map<string,string>>")
    )
    return deduplicate_entries(
        F.coalesce(
            fast_path_entries, F.transform(parse_typed_entries(series), parse_day)
        )
    )


def _bad_cell_result() -> Column:
    """Report the bad row's date if invalid, otherwise its first invalid field in source order."""
    day = F.get("days", "bad_row")
    is_bad_date = F.col("bad_fields")[0]
    bad_keys = F.filter(F.lit(list(DAY_KEYS)), lambda _, i: F.col("bad_fields")[i + 1])
    reversed_bad_keys = F.array_intersect(F.reverse(F.map_keys(day.value)), bad_keys)
    key = F.try_element_at(reversed_bad_keys, F.lit(-1))
    value = get_string_member(
        parse_typed_entries(
            get_last_member(parse_json_object(F.col("series")), day.key)
        ),
        key,
    )
    return cell_validation_result(
        F.when(is_bad_date, "the date").otherwise(key),
        F.when(is_bad_date, day.key).otherwise(value),
    )


def _day_cells(day: Column) -> Column:
    """Extract the raw values of a ``(date, members)`` entry in ``FIELDS`` order.

    Defaults apply only to missing keys. A JSON null becomes ``''``, which every parser rejects.
    """
    keys = F.lit(list(DAY_KEYS))
    defaults = F.lit(list(DAY_KEYS.values()))
    members = day.value

    def get_or_default(key: Column, default: Column) -> Column:
        has_key = F.map_contains_key(members, key)
        return F.when(
            has_key, F.coalesce(get_last_member(members, key), F.lit(""))
        ).otherwise(default)

    def nan_to_null(key: Column, text: Column) -> Column:
        return F.when(~text.isin(*NAN_SPELLINGS) | (key == VOLUME_KEY), text)

    # Fast path: most records have exactly the expected keys in order and need no lookups.
    source_values = F.transform(
        F.map_values(members), lambda text: F.coalesce(text, F.lit(""))
    )
    has_expected_keys = F.map_keys(members) == keys
    raw_values = F.when(has_expected_keys, source_values).otherwise(
        F.zip_with(keys, defaults, get_or_default)
    )
    return F.concat(F.array(day.key), F.zip_with(keys, raw_values, nan_to_null))
