"""Parse JSON objects as maps, resolving duplicate keys to their last occurrence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.arrays import bind, index_of

_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object's top-level members into a string map. Other input returns null."""
    # Spark ignores trailing content after the first value. To detect it, wrap the text in an array
    # followed by a sentinel. The sentinel is a hash, so the text cannot forge it, and the parser
    # only reaches it if the text is exactly one complete value.
    digest = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":"'), digest, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, "array<map<string,string>>", {"allowSingleQuotes": "false"}
    )
    return bind(
        parsed, lambda items: F.when(F.get(items, 1)["seal"] == digest, items[0])
    )


def parse_typed_entries(text: Column) -> Column:
    """Parse a JSON object into ``(key, value, is_string)`` entries.

    In a string map, a string containing JSON is indistinguishable from nested JSON, so the object
    is parsed a second time with a marker prefixed to each string.
    """
    marked = parse_json_object(F.regexp_replace(text, _STRING, '"~$1"'))
    return F.zip_with(
        F.map_entries(parse_json_object(text)),
        F.map_values(marked),
        lambda entry, value: entry.withField(
            "is_string", F.left(value, F.lit(1)).eqNullSafe("~")
        ),
    )


def get_string_member(entries: Column, key: Column | str) -> Column:
    """Return the last value for ``key`` from ``parse_typed_entries``, or null if not a string."""
    last_entry = F.try_element_at(
        F.filter(entries, lambda entry: entry.key == key), F.lit(-1)
    )
    return bind(last_entry, lambda entry: F.when(entry.is_string, entry.value))


def get_last_member(members: Column, key: Column | str) -> Column:
    """Return the last value for ``key``. A plain map lookup would return the first."""
    position = index_of(F.reverse(F.map_keys(members)), key)
    return F.get(F.reverse(F.map_values(members)), position)


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate an object's entries by key, keeping the last occurrence and preserving order."""

    def keep_last_per_key(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys, lambda x, i: ~x.key.eqNullSafe(F.get(sorted_keys, i + 1).key)
        )

    def deduplicate(items: Column) -> Column:
        indexed_keys = F.transform(
            items, lambda x, i: F.struct(x.key.alias("key"), i.alias("at"))
        )
        indices = F.sort_array(
            bind(F.sort_array(indexed_keys), keep_last_per_key)["at"]
        )
        has_duplicates = F.array_size(F.array_distinct(items.key)) < F.array_size(items)
        return F.when(
            has_duplicates, F.transform(indices, lambda i: items[i])
        ).otherwise(items)

    return bind(entries, deduplicate)
