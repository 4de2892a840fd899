"""Text cleaning expressions.

Each function returns a Spark SQL expression string over a column reference,
so a whole projection is sent to the JVM in one call (wrap one in
``pyspark.sql.functions.expr`` to use it as a ``Column``).
"""

from __future__ import annotations

import re

# Characters Python's str.isspace() accepts: ASCII white space, the
# information separators, NEL, no-break space and the Unicode space separators.
WHITE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
# The same characters, one by one.
WHITE_SPACE_CHARS = (
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
    + ["\x85", "\xa0", "\u1680"] + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def ref(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A SQL string literal; characters outside printable ASCII are written
    as \\uXXXX escapes."""
    out = []
    for ch in value:
        if ch == "\\" or ch == "'":
            out.append("\\" + ch)
        elif " " <= ch <= "~":
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


def raw_pattern(pattern: str) -> str:
    """A raw SQL string literal for a regular expression."""
    if "'" in pattern:
        raise ValueError("patterns may not contain a single quote")
    return f"r'{pattern}'"


def trim_spaces(e: str) -> str:
    """Remove leading and trailing U+0020 spaces only; tabs and other white
    space stay.  NULL stays NULL."""
    return f"trim({e})"


def blank_to_null(e: str) -> str:
    """Trim spaces, then turn the empty string into NULL."""
    return f"nullif(trim({e}), '')"


def strip_white_space(e: str) -> str:
    """Remove every kind of surrounding white space (tabs, no-break spaces...)."""
    return f"regexp_replace({e}, {raw_pattern(EDGE_WHITE_SPACE)}, '')"


def is_placeholder(e: str, placeholders: tuple[str, ...]) -> str:
    """True for a non-NULL value that is only a placeholder such as 'nan' or
    'None', compared after stripping white space and lower-casing.

    Without placeholders nothing is one.  Written as one anchored match, which rejects ordinary values at their
    first character."""
    if not placeholders:
        return "false"
    words = "|".join(re.escape(p.lower()) for p in placeholders if p)
    optional = "?" if "" in placeholders else ""
    body = f"(?:{words}){optional}" if words else ""
    pattern = f"(?i)^{WHITE_SPACE_CLASS}*{body}{WHITE_SPACE_CLASS}*\\z"
    # Only a value starting with white space or a placeholder's first letter
    # can match; the set lookup spares the regular expression for the rest.
    starts = sorted({p[0].lower() for p in placeholders if p} | {p[0].upper() for p in placeholders if p})
    first = ", ".join(sql_text(ch) for ch in [*WHITE_SPACE_CHARS, *starts])
    return f"({e} IS NOT NULL AND substr({e}, 1, 1) IN ({first}) AND {e} RLIKE {raw_pattern(pattern)})"


def code_points(e: str) -> str:
    """Length in Unicode code points."""
    return f"char_length({e})"
