"""Render typed OTLP attribute values as the text the tables store.

Every function here returns a Column built from Spark's built-in
functions, so it runs inside the JVM and can be used inside higher-order
functions such as ``transform`` over attribute lists.  Expressions are kept
small on purpose: a value that is needed several times is bound once with
:func:`let` instead of being repeated, because repeated subtrees multiply
the size of the plan Catalyst has to optimize.

Text rules:
  * stringValue as is; boolValue as ``true`` / ``false``; intValue in decimal;
  * doubleValue as the shortest text that reads back to the same double,
    plain for magnitudes from 1e-6 up to 1e21 and exponent form otherwise
    (``1e+21``, ``1e-7``), with ``NaN``, ``Infinity`` and ``-Infinity``;
  * bytesValue as standard padded base64;
  * arrayValue and kvlistValue as compact JSON of the plain values, with
    object keys sorted, however deep they are nested;
  * ``''`` when no member is set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A nested OTLP/JSON value as the text parser sees it: numbers keep their
# JSON token text (a quoted 64-bit integer or a "NaN" string arrives without
# its quotes), bytes are base64 text, and ``plain`` is the finished JSON text
# of a list inside the value.
_NESTED_VALUE = (
    "struct<stringValue:string,boolValue:boolean,intValue:string,doubleValue:string,"
    "bytesValue:string,plain:string>"
)
_MEMBERS = [member.split(":")[0] for member in _NESTED_VALUE[len("struct<"):-1].split(",")]
_NON_FINITE = ["NaN", "Infinity", "-Infinity"]
# One element schema for both list shapes: array elements set the value
# members, key-value entries set key and value.
_LIST_SCHEMA = (
    "struct<values:array<struct<key:string,value:" + _NESTED_VALUE + ","
    + _NESTED_VALUE[len("struct<"):-1] + ">>>"
)
_JSON_OPTIONS = {"allowNonNumericNumbers": "true"}

# The start of a list member, and a whole one with no list member inside.
_LIST_START = r'"(?:array|kvlist)Value"\s*:\s*\{'
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_INNERMOST_LIST = (
    r"(?s)" + _LIST_START + r'\s*(?:"values"\s*:\s*\[(?:[^"\[\]]++|(?!' + _LIST_START + ")" + _QUOTED + r")*+\]\s*)?\}"
)

# Exponent form as printf's %e writes it: sign, first digit, other digits, exponent.
_PRINTF_SCI = r"^(-?)([0-9])(?:\.([0-9]+))?e([-+][0-9]+)$"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda binding)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _ecma_from_sci(p: Column) -> Column:
    """p = struct(sign, digits, e): digits has no trailing zeros, value = d.ddd x 10^e."""
    digits, e = p["digits"], p["e"]
    n = F.length(digits)
    plain_big = F.when(n <= e + 1, F.rpad(digits, e + 1, "0")).otherwise(
        F.concat(digits.substr(F.lit(1), e + 1), F.lit("."), digits.substr(e + 2, F.lit(400)))
    )
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    expo = F.concat(
        digits.substr(1, 1),
        F.when(n > 1, F.concat(F.lit("."), digits.substr(F.lit(2), F.lit(400)))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.abs(e).cast("string"),
    )
    body = F.when((e >= 0) & (e <= 20), plain_big).when((e >= -6) & (e < 0), plain_small).otherwise(expo)
    return F.concat(p["sign"], body)


def _shortest_sci(x: Column) -> Column:
    """Fewest significant digits (1 to 17) whose %e text reads back as ``x``."""
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x),
    )
    return F.coalesce(
        F.try_element_at(F.filter(candidates, lambda c: c.cast("double") == x), F.lit(1)),
        F.element_at(candidates, -1),
    )


def _java_parts(s: Column) -> Column:
    """struct(sign, digits, e) from Java's Double.toString text (plain or ``E`` form)."""
    unsigned = F.regexp_replace(s, "^-", "")
    mantissa = F.substring_index(unsigned, "E", 1)
    exp10 = F.when(F.instr(unsigned, "E") > 0, F.substring_index(unsigned, "E", -1).cast("int")).otherwise(F.lit(0))
    int_part = F.substring_index(mantissa, ".", 1)
    all_digits = F.concat(int_part, F.substring_index(mantissa, ".", -1))
    leading = F.length(F.regexp_extract(all_digits, "^(0*)", 1))
    return F.struct(
        F.when(F.startswith(s, F.lit("-")), F.lit("-")).otherwise(F.lit("")).alias("sign"),
        F.regexp_replace(F.regexp_replace(all_digits, "^0+", ""), "0+$", "").alias("digits"),
        (F.length(int_part) - 1 - leading + exp10).alias("e"),
    )


def _printf_parts(s: Column) -> Column:
    """struct(sign, digits, e) from printf's ``%e`` text."""
    return F.struct(
        F.regexp_extract(s, _PRINTF_SCI, 1).alias("sign"),
        F.regexp_replace(
            F.concat(F.regexp_extract(s, _PRINTF_SCI, 2), F.regexp_extract(s, _PRINTF_SCI, 3)), "0+$", ""
        ).alias("digits"),
        F.regexp_extract(s, _PRINTF_SCI, 4).cast("int").alias("e"),
    )


def double_text(d: Column) -> Column:
    """Shortest round-trip text of a double, in the form JSON encoders use.

    Plain digits for magnitudes from 1e-6 up to 1e21 (``0.000001``,
    ``12345678``), exponent form otherwise (``1e+21``, ``1.5e-7``); NaN,
    Infinity and -Infinity as words; zero as ``0`` or ``-0``.  Java's own
    digits are used when there are at most 15 of them; longer ones can be
    one digit too many on older JVMs, so those values search for the
    fewest digits that read back to the same double.
    """

    def choose(parts: Column) -> Column:
        return F.when(F.length(parts["digits"]) <= 15, parts).otherwise(let(_shortest_sci(d), _printf_parts))

    special = F.isnan(d) | (F.abs(d) == F.lit(float("inf"))) | (d == F.lit(0.0))
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(special, F.regexp_replace(d.cast("string"), r"\.0$", ""))
        .otherwise(let(let(_java_parts(d.cast("string")), choose), _ecma_from_sci))
    )


def json_quote(s: Column) -> Column:
    """A string as a JSON string literal (NULL stays NULL)."""
    return F.when(s.isNotNull(), F.regexp_extract(F.to_json(F.array(s)), r"(?s)^\[(.*)\]$", 1))


def _bool_text(b: Column) -> Column:
    return F.when(b, F.lit("true")).when(~b, F.lit("false"))


def _nested_double(token: Column) -> Column:
    """A double's JSON token in the form of :func:`double_text`, from Java's own digits.

    The search for fewer digits is left out, since nested values are
    rendered inside several loops and every node of the plan counts there.
    """
    return let(token.cast("double").cast("string"), lambda s: F.when(s.isin("0.0", "-0.0"), F.substring_index(s, ".", 1)).otherwise(
        let(_java_parts(s), _ecma_from_sci)))


def _plain_json(value: Column) -> Column:
    """Compact JSON of one value parsed from OTLP/JSON text."""
    return F.coalesce(
        json_quote(value.stringValue),
        _bool_text(value.boolValue),
        value.intValue,
        F.when(value.doubleValue.isin(*_NON_FINITE), json_quote(value.doubleValue)).otherwise(_nested_double(value.doubleValue)),
        json_quote(value.bytesValue),
        value.plain,
        F.lit("null"),
    )


def _innermost_json(member: Column) -> Column:
    """``"arrayValue":{"values":[...]}`` text without lists inside as a plain JSON
    array; as an object with sorted keys when the member is ``kvlistValue``.

    Both shapes are read with one schema whose elements carry the value
    members directly (array elements) and a key and value (list entries).
    """
    is_kvlist = F.startswith(member, F.lit('"kvlist'))
    parsed = F.from_json(F.regexp_replace(member, r'^"\w+"\s*:', ""), _LIST_SCHEMA, _JSON_OPTIONS)
    pairs = F.transform(
        F.coalesce(parsed["values"], F.array()),
        lambda e: F.struct(
            F.coalesce(e.key, F.lit("")).alias("k"),
            let(F.when(is_kvlist, e.value).otherwise(F.struct(*[e[m].alias(m) for m in _MEMBERS])), _plain_json).alias("v"),
        ),
    )

    def render(ps: Column) -> Column:
        as_object = F.concat(
            F.lit("{"),
            F.array_join(F.transform(F.array_sort(ps), lambda p: F.concat(json_quote(p.k), F.lit(":"), p.v)), ","),
            F.lit("}"),
        )
        as_array = F.concat(F.lit("["), F.array_join(F.transform(ps, lambda p: p.v), ","), F.lit("]"))
        return F.when(is_kvlist, as_object).otherwise(as_array)

    return let(pairs, render)


def _list_json(value: Column) -> Column:
    """The value's array or key-value list as plain JSON of any depth; NULL without one.

    Works from the inside out: each step replaces one innermost list by a
    ``plain`` member holding its finished text, until only the outermost is
    left.  There are as many steps as lists.  Text that is no OTLP/JSON
    list stays as it is.
    """
    text = F.coalesce(value.arrayValue, value.kvlistValue)
    start = F.concat(F.when(value.arrayValue.isNotNull(), F.lit('{"arrayValue":')).otherwise(F.lit('{"kvlistValue":')), text, F.lit("}"))

    def step(rest: Column, _: Column) -> Column:
        return let(
            F.regexp_extract(rest, _INNERMOST_LIST, 0),
            lambda found: F.when(found == "", rest).otherwise(
                F.replace(rest, found, F.concat(F.lit('"plain":'), json_quote(_innermost_json(found))))
            ),
        )

    steps = F.sequence(F.lit(0), F.regexp_count(text, F.lit(_LIST_START)))
    return F.coalesce(F.get_json_object(F.aggregate(steps, start, step), "$.plain"), text)


def attribute_text(value: Column) -> Column:
    """Text of one typed attribute value (the ANY struct); '' when unset."""
    return F.coalesce(
        value.stringValue,
        _bool_text(value.boolValue),
        value.intValue.cast("string"),
        double_text(value.doubleValue),
        F.base64(value.bytesValue),
        _list_json(value),
        F.lit(""),
    )


def attribute_entries(attrs: Column) -> Column:
    """Attribute list as array<struct<key, text>>, order and repeats kept."""
    return F.transform(
        F.coalesce(attrs, F.array()),
        lambda a: F.struct(a.key.alias("key"), attribute_text(a.value).alias("text")),
    )


def last_of_each_key(attrs: Column) -> Column:
    """The entries of an attribute list whose key does not occur again later.

    Entries with a NULL key are left out, since they cannot be map keys.
    Most lists have neither; they are told by their distinct keys and stay as they are.
    """
    keys = F.transform(F.coalesce(attrs, F.array()), lambda a: a.key)
    last = F.filter(
        F.coalesce(attrs, F.array()),
        lambda a, i: a.key.isNotNull() & ~F.exists(F.slice(keys, i + 2, F.size(keys)), lambda k: k.eqNullSafe(a.key)),
    )
    distinct = F.array_except(attrs["key"], F.array(F.lit(None).cast("string")))
    return F.when(F.size(distinct) == F.size(attrs), attrs).otherwise(last)


def attribute_map(attrs: Column, drop_empty: bool = False) -> Column:
    """Attribute list as a text map; the last of repeated keys wins.

    With ``drop_empty`` entries whose text is '' are removed after the merge.
    """
    m = F.map_from_entries(attribute_entries(last_of_each_key(attrs)))
    if drop_empty:
        m = F.map_filter(m, lambda k, v: v != F.lit(""))
    return F.coalesce(m, F.create_map().cast("map<string,string>"))
