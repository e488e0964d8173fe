"""Request fields to candidate payloads: what a screening web framework hands the detectors.

One projection per request, no shuffle: decode the path, query and form
parameters, read JSON bodies, and flatten everything into an ordered,
distinct list of candidate strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.strict_json import STRICT, is_json_value
from gatesift.functions.text import bind, form_decode, is_blank, percent_decode, strip_ws

FORM_TYPE = "application/x-www-form-urlencoded"
JSON_TYPE = "application/json"
LOCATIONS = ("path", "query", "form", "json", "body")
CANDIDATE_TYPE = "array<struct<location:string,payload:string>>"


def media_type(content_type: Column) -> Column:
    """Content type before any ';', stripped and lower-cased; null when absent."""
    return F.lower(strip_ws(F.substring_index(content_type, ";", 1)))


def parameter_values(encoded: Column) -> Column:
    """Values of an ``a=1&b=2`` string as the framework presents them.

    Pieces split at '&' and at their first '=' (no '=' gives an empty
    value); keys and values form-decoded; for each distinct key, in order of
    first appearance, its first value decoded once more, kept when not
    empty.  Null gives an empty array.
    """
    pieces = F.split(F.coalesce(encoded, F.lit("")), "&", -1)
    pairs = F.transform(
        pieces,
        lambda p: F.struct(
            form_decode(F.substring_index(p, "=", 1)).alias("k"),
            F.when(F.instr(p, "=") > 0, form_decode(F.substr(p, F.instr(p, "=") + 1))).otherwise(F.lit("")).alias("v"),
        ),
    )

    def firsts(kv: Column) -> Column:
        def with_keys(keys: Column) -> Column:
            first = F.filter(kv, lambda x, i: F.array_position(keys, x["k"]) == i + 1)
            return F.filter(F.transform(first, lambda x: percent_decode(x["v"])), lambda v: v != "")

        return bind(F.transform(kv, lambda x: x["k"]), with_keys)

    return F.when(encoded.isNull(), F.array().cast("array<string>")).otherwise(bind(pairs, firsts))


def decode_request_fields(requests: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(request_id, carry..., media_type, path_text, query_values, form_values, body_text) per request row."""
    mt = media_type(F.col("content_type"))
    return requests.select(
        "request_id", *(carry or []),
        mt.alias("media_type"),
        percent_decode(percent_decode(F.col("path"))).alias("path_text"),
        parameter_values(F.col("query_string")).alias("query_values"),
        F.when(mt == FORM_TYPE, parameter_values(F.col("body")))
        .otherwise(F.array().cast("array<string>"))
        .alias("form_values"),
        percent_decode(F.col("body")).alias("body_text"),
    )


def python_json_spacing(text: Column) -> Column:
    """Compact JSON text with ', ' and ': ' separators outside strings.

    Every string literal and every separator is first followed by a U+0001
    marker (which JSON text cannot hold raw); then markers after strings are
    dropped and markers after separators become spaces.
    """
    marked = F.regexp_replace(text, r'("(?:[^"\\]++|\\.)*+")|([,:])', "$1$2\u0001")
    return F.regexp_replace(F.replace(marked, F.lit('"\u0001'), F.lit('"')), "([,:])\u0001", "$1 ")


def json_parts(body: Column) -> dict[str, Column]:
    """Parsed pieces of a JSON body, computed once: entries as text, entries as variants,
    trimmed text (null unless the body is exactly one JSON value)."""
    return {
        "_json_text": F.map_entries(F.from_json(body, "map<string,string>", STRICT)),
        "_json_variant": F.map_entries(F.from_json(body, "map<string,variant>", STRICT)),
        "_json_trimmed": F.when(is_json_value(body), strip_ws(body)),
    }


def json_values(body: Column, parts: dict[str, Column] | None = None) -> Column:
    """Candidates of a JSON body: top-level object values in key order, or a whole array.

    A repeated key keeps its first position and its last value.  A
    non-blank string value is taken as it is; any other value becomes JSON
    text.  Other or malformed bodies give nothing.  ``parts`` may hold the
    columns of ``json_parts`` computed in an earlier projection.
    """
    p = parts or json_parts(body)
    strings, variants, trimmed = p["_json_text"], p["_json_variant"], p["_json_trimmed"]
    is_object = trimmed.startswith("{") & strings.isNotNull()

    def object_values(entries: Column) -> Column:
        def with_keys(keys: Column) -> Column:
            n = F.size(keys)
            first = F.filter(F.sequence(F.lit(1), n), lambda i: F.array_position(keys, F.element_at(keys, i)) == i)

            def value_at(i: Column) -> Column:
                last = (n + 1 - F.array_position(F.reverse(keys), F.element_at(keys, i))).cast("int")
                e = F.element_at(entries, last)
                raw = e["s"]["value"]
                # Repeated keys in a nested object leave all variants null; then only the text tells the type.
                kind = F.schema_of_variant(e["v"]["value"])
                as_string = F.coalesce(kind == "STRING", ~raw.rlike(r"^[\[{]"))
                quoted = F.regexp_extract(F.to_json(F.struct(raw.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
                return (
                    F.when(raw.isNull(), F.lit("null"))
                    .when(as_string & is_blank(raw), quoted)
                    .when(as_string, raw)
                    .otherwise(python_json_spacing(raw))
                )

            return F.transform(first, value_at)

        return bind(F.transform(entries, lambda e: e["s"]["key"]), with_keys)

    zipped = F.arrays_zip(strings.alias("s"), F.coalesce(variants, F.array_repeat(F.lit(None), F.size(strings))).alias("v"))
    array_text = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "map<string,string>")["v"]
    is_array = trimmed.startswith("[")
    empty = F.array().cast("array<string>")
    return (
        F.when(is_object, F.when(F.size(strings) > 0, object_values(zipped)).otherwise(empty))
        .when(is_array & array_text.isNotNull(), F.array(python_json_spacing(array_text)))
        .otherwise(empty)
    )


def _tagged(location: str, values: Column) -> Column:
    return F.transform(values, lambda v: F.struct(F.lit(location).alias("location"), v.alias("payload")))


def candidate_list(fields: DataFrame, body: Column, parts: dict[str, Column] | None = None) -> Column:
    """``array<struct<location, payload>>``: stripped, non-empty, first occurrence only."""
    mt = F.col("media_type")
    last_segment = F.substring_index(F.col("path_text"), "/", -1)
    path = F.when(F.col("path_text").isNull(), F.array().cast("array<string>")).otherwise(F.array(last_segment))
    json = F.when(mt == JSON_TYPE, json_values(body, parts)).otherwise(F.array().cast("array<string>"))
    raw_body = F.when((mt.isNull() | (mt != FORM_TYPE)) & F.col("body_text").isNotNull(), F.array(F.col("body_text"))).otherwise(
        F.array().cast("array<string>")
    )
    everything = F.concat(
        _tagged("path", path), _tagged("query", F.col("query_values")), _tagged("form", F.col("form_values")),
        _tagged("json", json), _tagged("body", raw_body),
    )
    stripped = F.filter(
        F.transform(everything, lambda c: F.struct(c["location"].alias("location"), strip_ws(c["payload"]).alias("payload"))),
        lambda c: c["payload"] != "",
    )

    def distinct_first(cands: Column) -> Column:
        def with_payloads(payloads: Column) -> Column:
            return F.filter(cands, lambda c, i: F.array_position(payloads, c["payload"]) == i + 1)

        return bind(F.transform(cands, lambda c: c["payload"]), with_payloads)

    return bind(stripped, distinct_first)


def with_candidates(requests: DataFrame) -> DataFrame:
    """All request columns plus ``candidates``: the ordered candidate array of each row.

    A projection: the rows keep whatever partitioning they had (for example
    by request_id after deduplication).
    """
    staged = decode_request_fields(requests, carry=[c for c in requests.columns if c != "request_id"])
    is_json = F.col("media_type") == JSON_TYPE
    # JSON bodies are parsed once here; the candidate list below reads these columns.
    parsed = staged.select("*", *[F.when(is_json, c).alias(name) for name, c in json_parts(F.col("body")).items()])
    parts = {name: F.col(name) for name in json_parts(F.col("body"))}
    return parsed.select(*requests.columns, candidate_list(parsed, F.col("body"), parts).alias("candidates"))


def explode_candidates(with_cands: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(request_id, keep..., pos, location, payload) from ``with_candidates`` rows."""
    # A plain posexplode lets Spark filter on the size of ``candidates`` first, for which it builds them once more.
    extra = keep or []
    exploded = with_cands.select("request_id", *extra, F.posexplode_outer("candidates").alias("pos", "c"))
    return exploded.filter(F.col("pos").isNotNull()).select(
        "request_id", *extra, F.col("pos").cast("int").alias("pos"), F.col("c.location").alias("location"),
        F.col("c.payload").alias("payload"),
    )


def extract_candidates(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(request_id, keep..., pos, location, payload): one row per candidate of each request.

    ``requests`` should hold one row per request_id (see ``dedupe_requests``).
    """
    return explode_candidates(with_candidates(requests), keep)
