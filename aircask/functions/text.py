"""Column expressions for lines, CSV fields and list-literal payloads.

Everything here is a built-in Spark SQL expression, so it runs inside the JVM
and is evaluated per row without any Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line ends: CR LF, a lone CR or a lone LF end a physical line.
EOL = r"\r\n|\r|\n"
# One line end at the very end of a text; it closes the last line and adds none.
FINAL_EOL = r"(?:\r\n|\r|\n)\z"
# Unicode white space plus the separators U+001C..U+001F, at either end of a line.
STRIP = r"(?U)\A[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"
# Lines with visible ASCII at both ends have nothing to strip, which is quickly seen.
STRIPPED = r"(?s)\A[!-~](?:.*[!-~])?\z"
# One CSV field after a leading comma: a quoted field (possibly unclosed, possibly
# followed by more text up to the next comma) or an unquoted run without commas.
FIELD = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
# A quoted token: group 1 is the quoted body, group 2 the text after the closing quote.
QUOTED = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'
# Characters that a list literal must escape as \xhh, \uhhhh or \Uhhhhhhhh: the
# Unicode categories Cc, Cf, Cs, Co, Cn, Zl, Zp and Zs, except the ASCII space and
# the tab, LF and CR, which have their own short escapes.
UNSEEN = r"\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Cn}\p{Zl}\p{Zp}\p{Zs}"
NON_PRINTABLE = rf"[{UNSEEN}&&[^ \t\n\r]]"
# Text that a list literal takes as it is, in single quotes. ASCII comes first, as it is quickly seen.
PLAIN = rf"\A[ -&(-\[\]-~[^\x00-\x7f{UNSEEN}]]+\z"
# One field of a list literal, in single or double quotes; a backslash escapes what follows it.
LITERAL = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
# One escape within such a field, or the plain text up to the next one.
ESCAPE_OR_TEXT = r"\\(?:x[0-9a-f]{2}|u[0-9a-f]{4}|U[0-9a-f]{8}|.)|[^\\]++"
# A list literal whose fields are all in single quotes and have no escapes.
PLAIN_LIST = r"\A\['[^'\\]*+(?:', '[^'\\]*+)*+'\]\z"


def split_lines(text: Column) -> Column:
    """Physical lines of a text, line ends removed; a final line end adds no line."""
    body = F.regexp_replace(text, FINAL_EOL, "")
    # Most texts have no CR and are just cut at each LF.
    plain = F.when(text.endswith("\n"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    return F.when(text == "", F.array().cast("array<string>")) \
        .when(text.contains("\r"), F.split(body, EOL, -1)).otherwise(F.split(plain, "\n", -1))


def strip_line(line: Column) -> Column:
    """Remove white space and U+001C..U+001F at both ends; inner text is untouched."""
    return F.when(line.rlike(STRIPPED), line).otherwise(F.regexp_replace(line, STRIP, ""))


def _unquote(token: Column) -> Column:
    body = F.regexp_extract(token, QUOTED, 1)
    tail = F.regexp_extract(token, QUOTED, 2)
    return F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)


def parse_csv_line(line: Column) -> Column:
    """Split one line into text fields: comma separated, double quotes, "" escapes.

    A field that starts with a quote runs to the closing quote (an unclosed quote
    runs to the end of the line) and any text after the closing quote is appended.
    Quotes elsewhere are ordinary characters; spaces are kept; empty fields are ''.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)
    fields = F.transform(tokens, lambda t: F.when(t.startswith('"'), _unquote(t)).otherwise(t))
    # Most lines have no quotes and are just cut at their commas.
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ",", -1))


def _hex_escape(ch: Column) -> Column:
    cp = F.ascii(ch)
    digits = F.lower(F.hex(cp))
    return (
        F.when(cp < 0x100, F.concat(F.lit("\\x"), F.lpad(digits, 2, "0")))
        .when(cp < 0x10000, F.concat(F.lit("\\u"), F.lpad(digits, 4, "0")))
        .otherwise(F.concat(F.lit("\\U"), F.lpad(digits, 8, "0")))
    )


def _render_field(field: Column) -> Column:
    use_double = field.contains("'") & ~field.contains('"')
    escaped = F.replace(field, F.lit("\\"), F.lit("\\\\"))
    escaped = F.when(use_double, escaped).otherwise(F.replace(escaped, F.lit("'"), F.lit("\\'")))
    escaped = F.replace(escaped, F.lit("\t"), F.lit("\\t"))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\n"))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    # Rare: other non-printable characters are escaped one character at a time.
    slow = F.array_join(
        F.transform(
            F.split(escaped, ""),
            lambda c: F.when(c.rlike(NON_PRINTABLE), _hex_escape(c)).otherwise(c),
        ),
        "",
    )
    body = F.when(field.rlike(NON_PRINTABLE), slow).otherwise(escaped)
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    return F.concat(quote, body, quote)


def render_record(fields: Column) -> Column:
    """Render a list of text fields as a list literal such as ['a', 'b']."""
    rendered = F.concat(F.lit("["), F.array_join(F.transform(fields, _render_field), ", "), F.lit("]"))
    # Most records have nothing to escape and are just joined.
    plain = F.concat(F.lit("['"), F.array_join(fields, "', '"), F.lit("']"))
    return F.when(F.array_join(fields, "").rlike(PLAIN), plain).otherwise(rendered)


def _unescape(piece: Column) -> Column:
    """The text of one escape such as \\n or \\xa0; other text stays as it is."""
    # A decoder drops the first byte-order mark, so that one in the text stays.
    code = F.concat(F.lit("0000FEFF"), F.lpad(F.substring(piece, F.lit(3), F.length(piece)), 8, "0"))
    return (
        F.when(~piece.startswith("\\"), piece)
        .when(F.length(piece) > 2, F.decode(F.unhex(code), "UTF-32"))
        .when(piece == "\\t", "\t").when(piece == "\\n", "\n").when(piece == "\\r", "\r")
        .otherwise(F.substring(piece, 2, 1))
    )


def parse_record(payload: Column) -> Column:
    """The text fields of a list literal, as `render_record` took them; no fields if it is none."""
    def field(literal: Column) -> Column:
        body = F.substring(literal, F.lit(2), F.length(literal) - 2)
        pieces = F.regexp_extract_all(body, F.lit(ESCAPE_OR_TEXT), 0)
        return F.when(body.contains("\\"), F.array_join(F.transform(pieces, _unescape), "")).otherwise(body)

    fields = F.transform(F.regexp_extract_all(payload, F.lit(LITERAL), 0), field)
    # Most payloads have no escapes and are just cut between their fields.
    plain = F.split(F.substring(payload, F.lit(3), F.length(payload) - 4), "', '", -1)
    return F.when(payload.rlike(PLAIN_LIST), plain) \
        .when(payload.startswith("[") & payload.endswith("]"), fields).otherwise(F.array().cast("array<string>"))


def is_utf8(data: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlongs, surrogates or > U+10FFFF)."""
    return F.is_valid_utf8(data.cast("string"))


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def landing_file_name(name: Column) -> Column:
    """A base name minus its final '.gz' when it ends exactly in '.csv.gz'."""
    return F.when(name.endswith(".csv.gz"), F.substring(name, F.lit(1), F.length(name) - 3)).otherwise(name)


def is_hidden_name(name: Column) -> Column:
    """Names starting with '_' or '.' are hidden from data scans."""
    return name.startswith("_") | name.startswith(".")


def partition_prefix(location_id: Column, year: Column) -> Column:
    """Archive prefix of a (location, year) partition, with its trailing slash."""
    return F.concat(F.lit("records/csv.gz/locationid="), location_id, F.lit("/year="),
                    year.cast("string"), F.lit("/"))


def key_partition_prefixes(key: Column) -> Column:
    """The 'records/csv.gz/locationid=<id>/year=<y>/' prefixes that a key lies under.

    A location may hold '/', so each folder named year=... can end such a prefix.
    """
    parts = F.split(key, "/", -1)
    years = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(parts) - 1)),
                     lambda i: (i >= 4) & F.element_at(parts, i).startswith("year="))
    prefixes = F.transform(years, lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/")))
    return F.when(key.startswith("records/csv.gz/locationid="), prefixes)


def n_items(array: Column) -> Column:
    """Number of elements, 0 for a null array, whatever the session's legacy size-of-null setting."""
    return F.when(array.isNull(), F.lit(0)).otherwise(F.size(array))
