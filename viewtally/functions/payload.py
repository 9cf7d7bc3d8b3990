"""JSON payload codec for page views, as column expressions.

A payload is one JSON object with the optional members ``platform`` and
``userId``.  Decoding is strict: anything else is rejected with a reason so it
can fail the job or be set aside.  Encoding writes both members, nulls
included, in a fixed order with a fixed escaping, so the same view always
encodes to the same bytes.  All work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wire field names of the payload, in the order they are written.
WIRE_FIELDS = ("platform", "userId")

# Outcomes of decoding one record, in the order the checks apply.
TOMBSTONE = "tombstone"          # null value: skipped
NULL_PAYLOAD = "null_payload"    # the JSON literal null: skipped
ACCEPTED = "accepted"
REJECT_REASONS = ("invalid_utf8", "empty", "malformed", "not_object",
                  "unknown_field", "bad_type")
SKIPPED = (TOMBSTONE, NULL_PAYLOAD)

_BLANKS = r"[ \t\r\n]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def written_number(text: Column, field: str) -> Column:
    """A member's number in plain digits, taken from the payload as it is written; null if it isn't found.

    This is for numbers that the parser would round: long ones, and those with an exponent.  Exponents beyond 400
    in size are left to the parser.
    """
    pattern = rf'"{field}"{_BLANKS}:{_BLANKS}(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?'

    def group(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    def plain(n: Column) -> Column:
        digits = F.concat(n.whole, n.fraction)
        point = F.length(n.whole) + n.exponent
        # Zeros in front or behind, so that the point falls between two digits.
        padded = F.concat(F.repeat(F.lit("0"), -point), digits, F.repeat(F.lit("0"), point - F.length(digits)))
        cut = F.greatest(point, F.lit(0))
        whole = F.regexp_replace(F.substring(padded, F.lit(1), cut), "^0+", "")
        rest = F.regexp_replace(F.substring(padded, cut + 1, F.length(padded)), "0+$", "")
        number = F.concat(F.when(whole == "", "0").otherwise(whole),
                          F.when(rest == "", "").otherwise(F.concat(F.lit("."), rest)))
        return F.when((n.whole != "") & (F.abs(n.exponent) <= 400),
                      F.concat(F.when(number == "0", "").otherwise(n.sign), number))

    exponent = F.when(group(4) == "", 0).otherwise(F.coalesce(group(4).try_cast("int"), F.lit(1000)))
    parts = F.struct(group(1).alias("sign"), group(2).alias("whole"), group(3).alias("fraction"),
                     exponent.alias("exponent"))
    return F.element_at(F.transform(F.array(parts), plain), 1)


def classify_payload_text(df: DataFrame, text: Column | str, raw_is_null: Column | None = None,
                          valid_utf8: Column | None = None) -> DataFrame:
    """Add ``outcome``, ``platform`` and ``user_id`` for the payload ``text`` of each row.

    ``text`` is the payload as a string (a binary cast to string keeps the raw
    bytes).  ``valid_utf8`` defaults to checking ``text``; ``raw_is_null``
    defaults to ``text`` being null.  The parsed JSON is bound to a lambda
    variable, so the payload is parsed once per row.
    """
    text = _col(text)
    is_null = text.isNull() if raw_is_null is None else raw_is_null
    utf8 = F.is_valid_utf8(text) if valid_utf8 is None else valid_utf8
    # Wrapping in brackets makes trailing content after the object a parse
    # error, which the JSON parser would otherwise ignore.  A payload can close
    # the bracket itself; it can't also close a brace at the same place.
    whole = F.try_parse_json(F.concat(F.lit('{"payload":'), text, F.lit("}"))).isNotNull()
    wrapped = F.when(~text.contains("]") | whole,
                     F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    parsed = F.try_variant_get(wrapped, "$", "array<variant>")

    def decide(items: Column, members: Column) -> Column:
        unknown = F.exists(F.map_keys(members), lambda k: ~k.isin(*WIRE_FIELDS))

        def nested(field: str) -> Column:
            kind = F.schema_of_variant(members.getItem(field))
            return kind.startswith("OBJECT") | kind.startswith("ARRAY")

        outcome = (F.when(is_null, F.lit(TOMBSTONE))
                   .when(~utf8, F.lit("invalid_utf8"))
                   .when(text.rlike(f"^{_BLANKS}\\z"), F.lit("empty"))
                   .when(text.rlike(f"^{_BLANKS}null{_BLANKS}\\z"), F.lit(NULL_PAYLOAD))
                   .when(items.isNull() | (F.size(items) != 1), F.lit("malformed"))
                   .when(members.isNull(), F.lit("not_object"))
                   .when(unknown, F.lit("unknown_field"))
                   .when(F.coalesce(nested("platform") | nested("userId"), F.lit(False)),
                         F.lit("bad_type"))
                   .otherwise(F.lit(ACCEPTED)))

        def member(field: str) -> Column:
            value = F.variant_get(members.getItem(field), "$", "string")
            rounded = F.schema_of_variant(members.getItem(field)) == "DOUBLE"
            return F.when(outcome == ACCEPTED,
                          F.when(rounded, F.coalesce(written_number(text, field), value)).otherwise(value))

        return F.struct(outcome.alias("outcome"), member("platform").alias("platform"),
                        member("userId").alias("user_id"))

    def with_items(items: Column) -> Column:
        members = F.try_variant_get(F.try_element_at(items, F.lit(1)), "$", "map<string,variant>")
        return F.element_at(F.transform(F.array(members), lambda m: decide(items, m)), 1)

    result = F.element_at(F.transform(F.array(parsed), with_items), 1)
    # A generator's output is computed once per row: a later filter on
    # ``outcome`` cannot be pushed below it to repeat the decoding.
    return df.select("*", F.inline(F.array(result)))


def json_string(value: Column | str) -> Column:
    """JSON text of a string value, or ``null``.

    Escapes '"' and '\\', uses the short forms for backspace, form feed,
    newline, carriage return and tab, writes other characters below U+0020 as
    \\u00XX with lower-case hex, and leaves every other character as itself.
    """
    value = _col(value)
    base = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    short = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}
    escaped = base
    for code in range(32):
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit(short.get(code, f"\\u{code:04x}")))
    # Control characters are rare: only those rows take the long replace chain.
    body = F.when(value.rlike(r"[\x00-\x1f]"), escaped).otherwise(base)
    return F.when(value.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def encode_payload(platform: Column | str, user_id: Column | str) -> Column:
    """Payload text {"platform":P,"userId":U} with no blanks and nulls written out."""
    return F.concat(F.lit('{"platform":'), json_string(platform),
                    F.lit(',"userId":'), json_string(user_id), F.lit("}"))


def render_view_line(platform: Column | str, user_id: Column | str) -> Column:
    """The printed form PageView{platform='P', userId='U'}; nulls print as null."""
    return F.concat(F.lit("PageView{platform='"), F.coalesce(_col(platform), F.lit("null")),
                    F.lit("', userId='"), F.coalesce(_col(user_id), F.lit("null")),
                    F.lit("'}"))
