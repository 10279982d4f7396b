"""JSON access through Spark's Variant type.

Payloads stay JSON text at rest and are parsed once per row with
``try_parse_json``; invalid text parses to NULL instead of failing the job.

The parser would turn long or exponential numbers into doubles. So each number is
parsed as a text of the digits written, behind a mark that no other text begins
with. ``text`` gives those digits back, and ``canonical`` brings them to one
normal form, so numbers of any length and spelling compare exactly. Variant sorts
the members of objects: equality of canonical texts is equality of JSON values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Object members that may hold a page's item list, in the order they are tried.
ENVELOPE_KEYS = ("itens", "items", "data", "result", "content")


# The parser ignores what follows the first value, so a text is parsed as the
# first element of an array that must end with this one.
END = "end of the text"

# What stands before a number's digits, as a character and as JSON writes it. Of
# texts that begin with it, it is doubled.
MARK, WRITTEN_MARK = "\u0001", r'"\u0001'

# A JSON string, or a number outside of strings.
STRING_OR_NUMBER = (r'("(?:[^"\\]|\\.)*+")|(?<![\w.+-])'
                    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?![\w.+-])")

# Digits before and after the point up to which numbers are written out in full.
LONGEST_PLAIN = 300


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def once(value: Column) -> Column:
    """A column of a select that is worked out once per row, whatever later steps filter by.

    Filters on a plain column are moved before the select, each with copies of the
    column's expression; the element of an exploded array stays where it is."""
    return F.explode(F.array(value))


def _marked(text: Column) -> Column:
    """JSON text with each number made a marked string."""
    doubled = F.replace(text, F.lit(WRITTEN_MARK), F.lit(WRITTEN_MARK + WRITTEN_MARK[1:]))
    found = F.regexp_replace(doubled, STRING_OR_NUMBER, "$1\u0002$2\u0003")
    numbers = F.replace(F.replace(found, F.lit("\u0002\u0003"), F.lit("")), F.lit("\u0002"), F.lit(WRITTEN_MARK))
    return F.translate(numbers, "\u0003", '"')


def parse(text: Column) -> Column:
    """JSON text to Variant; NULL for NULL or invalid text, such as a text
    with anything but white space after its first value."""
    closed = F.try_parse_json(F.concat(F.lit("["), _marked(text), F.lit(f',"{END}"]')))
    return _let(closed, lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == END)
        & F.try_variant_get(v, "$[2]", "variant").isNull(),
        F.try_variant_get(v, "$[0]", "variant")))


def field(v: Column, path: str) -> Column:
    """The Variant at ``path`` (``$.a.b``, ``$.a[0].b``); NULL when missing."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column, path: str = "$") -> Column:
    """Field text: a JSON string as is, a number or boolean as written, an object
    or array as JSON; NULL when missing or JSON null."""
    return F.regexp_replace(F.try_variant_get(v, path, "string"), r'^\x01|"\\u0001(-?\d[^"]*)"', "$1")


def kind(v: Column) -> Column:
    """Upper-case JSON kind of a Variant: STRING, NUMBER, BOOLEAN, OBJECT,
    ARRAY or NULL (JSON null); NULL when ``v`` is NULL."""
    word = F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    return (F.when(F.try_variant_get(v, "$", "string").rlike(r"^\x01[^\x01]"), F.lit("NUMBER"))
            .when(word == "VOID", F.lit("NULL"))
            .otherwise(word))


def _normal(number: Column) -> Column:
    """A JSON number in normal form: no exponent, and no zeros before or after its
    digits, or if over ``LONGEST_PLAIN`` digits long, all digits and an exponent."""
    part = lambda text, i: F.regexp_extract(text, r"^-?(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?$", i)

    def read(text: Column) -> Column:
        """Sign and digits, and the place of the point from the first digit on."""
        digits = F.ltrim(F.concat(part(text, 1), part(text, 2)), F.lit("0"))
        exponent = F.coalesce(F.nullif(part(text, 3), F.lit("")).try_cast("bigint"), F.lit(0))
        return F.struct(F.when(text.startswith("-"), "-").otherwise("").alias("sign"), F.rtrim(digits, F.lit("0")).alias("digits"),
                        (exponent + F.length(digits) - F.length(part(text, 2))).alias("point"))

    def written(n: Column) -> Column:
        digits, point = n["digits"], n["point"]
        plain = F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), (-point).cast("int")), digits)).otherwise(
            F.concat(F.rpad(F.left(digits, point), point.cast("int"), F.lit("0")),
                     F.when(F.length(digits) > point, F.concat(F.lit("."), F.substr(digits, point + 1))).otherwise("")))
        return F.when(digits == "", "0").otherwise(F.concat(n["sign"], F.when(F.abs(point) <= LONGEST_PLAIN, plain).otherwise(
            F.concat(digits, F.lit("e"), (point - F.length(digits)).cast("string")))))

    # An exponent beyond 64 bits stays as it is written.
    return _let(number, lambda text: F.when(F.length(part(text, 3)) > 18, text).otherwise(_let(read(text), written)))


def canonical(v: Column) -> Column:
    """Canonical JSON text of a Variant: members sorted, numbers in normal form."""
    def unmarked(text: Column) -> Column:
        short = F.regexp_replace(text, r'"\\u0001(-?\d+)(?:\.0*|(\.\d*?[1-9])0*)?"', "$1$2")
        # Texts that begin with the mark have it once again.
        pieces = F.transform(F.split(text, r'"\\u0001'), lambda piece, i: F.when(i == 0, piece).when(
            piece.startswith("\\u0001"), F.concat(F.lit('"'), piece)).otherwise(
            F.concat(_normal(F.substring_index(piece, '"', 1)), F.regexp_replace(piece, '^[^"]*"', ""))))
        others = text.rlike(r'"\\u0001(?:\\|-0|[^"]*[eE]|[^"]{%d})' % LONGEST_PLAIN)
        return F.when(others, F.array_join(pieces, "")).otherwise(short)

    return _let(F.to_json(v), unmarked)


def digest(v: Column) -> Column:
    """SHA-256 hex of the canonical text: equal exactly for equal JSON values."""
    return F.sha2(canonical(v), 256)


def as_array(v: Column) -> Column:
    """``array<variant>`` when ``v`` is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def item_list(body_text: Column, body: Column) -> Column:
    """The item list of a page body, or NULL when the body holds none.

    A top-level array is the list. In an object, the first of ``itens``,
    ``items``, ``data``, ``result``, ``content`` whose value is an array wins,
    even an empty one; otherwise the first array-valued member in the body's
    written order (Variant sorts keys, so the order comes from the text).
    """
    known = [F.try_variant_get(body, f"$.{key}", "array<variant>") for key in ENVELOPE_KEYS]
    members = F.try_variant_get(body, "$", "map<string,variant>")
    written = F.json_object_keys(body_text)
    first_array_key = F.get(
        F.filter(written, lambda k: as_array(F.element_at(members, k)).isNotNull()), 0)
    fallback = as_array(F.element_at(members, first_array_key))
    return F.coalesce(as_array(body), *known, fallback)
