"""Text cleaning as Column expressions (no Python UDFs).

The seven cleaning steps, applied in this order by :func:`clean_text`:

1. lower-case;
2. expand contractions from a dictionary (word pieces only, straight or curly apostrophe);
3. delete ``http`` together with the run of non-whitespace after it;
4. delete each shortest ``<...>`` span that stays within one line;
5. delete characters that change under compatibility decomposition (NFKD);
6. keep only ASCII letters, ASCII digits and whitespace;
7. keep only Unicode word characters and whitespace.

Characters are deleted, never replaced by spaces, and whitespace is neither trimmed nor
collapsed. "Whitespace" is the set of 29 Unicode whitespace characters below, which is wider
than Java's ``\\s``. NULL text stays NULL.
"""

from __future__ import annotations

import functools
import re
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 Unicode whitespace characters: tab..carriage return, the four information separators
# 0x1C-0x1F, space, next line, no-break space, Ogham space mark, en quad..hair space,
# line separator, paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITESPACE_CODEPOINTS = (
    [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
     0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def _class_body(codepoints) -> str:
    """Regex character-class body (no brackets) for a set of code points, as compact ranges."""
    cps = sorted(set(codepoints))
    parts = []
    i = 0
    while i < len(cps):
        j = i
        while j + 1 < len(cps) and cps[j + 1] == cps[j] + 1:
            j += 1
        lo, hi = cps[i], cps[j]
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
        i = j + 1
    return "".join(parts)


WS = _class_body(WHITESPACE_CODEPOINTS)


@functools.lru_cache(maxsize=1)
def decomposable_class() -> str:
    """Class body of the non-ASCII characters that do not occur in their own NFKD form.

    Generated from the running Python's Unicode database rather than listed by hand.
    """
    changed = []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if ch not in unicodedata.normalize("NFKD", ch):
            changed.append(cp)
    return _class_body(changed)


@functools.lru_cache(maxsize=1)
def _clean_keep_class() -> str:
    # After step 6 only ASCII letters, digits and whitespace remain; step 5 has already taken
    # the whitespace characters that decompose, and step 7 finds nothing more to delete.
    keep = [cp for cp in WHITESPACE_CODEPOINTS
            if chr(cp) in unicodedata.normalize("NFKD", chr(cp))]
    # Single characters are looked up in a table; ranges would be tried one after the other.
    keep += map(ord, string.ascii_letters + string.digits)
    return "".join(f"\\x{{{cp:X}}}" for cp in keep)


URL_PATTERN = f"http[^{WS}]+"
# The same links, found faster: most of their characters are plain ones, which need no look at the large class.
_FAST_URL_PATTERN = f"http(?=[^{WS}])[!-~]*+[^{WS}]*+"
TAG_PATTERN = "<[^>\\n]*>"
SPECIAL_PATTERN = f"[^A-Za-z0-9{WS}]"
PUNCT_PATTERN = f"[^\\p{{L}}\\p{{N}}_{WS}]"
WORD_CHARS = "\\p{L}\\p{N}_"
PIECE_PATTERN = f"[{WORD_CHARS}]+(?:['’][{WORD_CHARS}]+)*|[^{WORD_CHARS}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(c) -> Column:
    """Delete every ``http`` followed by one or more non-whitespace characters."""
    return F.regexp_replace(_col(c), _FAST_URL_PATTERN, "")


def strip_html(c) -> Column:
    """Delete each shortest ``<...>`` span without a line feed (a carriage return does not end it)."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def decomposable_pattern() -> str:
    # The ASCII guard lets the regex engine skip the large class for plain characters.
    return f"(?=[^\\x00-\\x7f])[{decomposable_class()}]"


def strip_decomposable(c) -> Column:
    """Delete every character that does not occur in its own NFKD decomposition."""
    return F.regexp_replace(_col(c), decomposable_pattern(), "")


def strip_special(c) -> Column:
    """Keep only ASCII letters, ASCII digits and whitespace."""
    return F.regexp_replace(_col(c), SPECIAL_PATTERN, "")


def strip_punctuation(c) -> Column:
    """Keep only Unicode letters, numbers, the underscore and whitespace."""
    return F.regexp_replace(_col(c), PUNCT_PATTERN, "")


def contraction_map_column(pairs: dict[str, str]) -> Column:
    """A literal map column from contracted form to expansion."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    kv = []
    for form, expansion in sorted(pairs.items()):
        kv += [F.lit(form), F.lit(expansion)]
    return F.create_map(*kv)


def text_pieces(c) -> Column:
    """Split text into word pieces (runs of word characters joined by single apostrophes) and gaps."""
    return F.regexp_extract_all(_col(c), F.lit(PIECE_PATTERN), 0)


# With more forms without an apostrophe than this, looking for each of them in a text no longer pays.
_MAX_PLAIN_FORMS = 40


def expand_contractions(c, contractions: Column | dict[str, str]) -> Column:
    """Replace each word piece found in the dictionary (curly apostrophe read as straight).

    The input is used as given; callers lower-case first. Pieces are never merged, so a form
    only matches a whole word piece. Of a dictionary given as such, only texts and words between spaces
    that may hold one of its forms are cut into pieces.
    """
    if isinstance(contractions, Column):
        return _expand_pieces(c, contractions, None)
    forms = {f: e for f, e in contractions.items() if re.fullmatch(r"\w+(?:'\w+)*", f)}
    text, plain = _col(c), sorted(f for f in forms if "'" not in f)
    if not forms:
        return text
    forms_column = contraction_map_column(forms)
    if len(plain) > _MAX_PLAIN_FORMS:
        return _expand_pieces(c, forms_column, plain)

    def may_match(t):
        return functools.reduce(lambda a, b: a | b, [F.contains(t, F.lit(part)) for part in ("'", "’", *plain)])

    words = F.transform(F.split(text, " "), lambda w: F.when(may_match(w), _expand_pieces(w, forms_column, plain)).otherwise(w))
    return F.when(may_match(text), F.array_join(words, " ")).otherwise(text)


def _expand_pieces(c, m: Column, plain: list[str] | None) -> Column:
    """``c`` with its pieces looked up in the map ``m``. A literal map is searched entry by entry, so pieces
    without an apostrophe are only looked up if they are among ``plain``."""
    pieces = text_pieces(c)

    def lookup(p):
        straight = F.replace(p, F.lit("’"), F.lit("'"))
        found = F.try_element_at(m, straight)
        if plain is None:
            return F.coalesce(found, p)
        has_apostrophe = F.contains(p, F.lit("'")) | F.contains(p, F.lit("’"))
        candidate = has_apostrophe | (F.array_contains(F.array(*[F.lit(f) for f in plain]), p) if plain else F.lit(False))
        return F.when(candidate, F.coalesce(found, p)).otherwise(p)

    replaced = F.transform(pieces, lookup)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(replaced, ""))


def clean_text(c, contractions: Column | dict[str, str] | None = None) -> Column:
    """All seven cleaning steps as one expression."""
    t = F.lower(_col(c))
    if contractions is not None:
        t = expand_contractions(t, contractions)
    t = strip_urls(t)
    t = strip_html(t)
    # Joining the runs that stay is several times faster than deleting single characters.
    return F.array_join(F.regexp_extract_all(t, F.lit(f"[{_clean_keep_class()}]+"), 0), "")


def is_blank(c) -> Column:
    """True when the text is empty or made only of whitespace."""
    return F.regexp_like(_col(c), F.lit(f"^[{WS}]*$"))


def text_length(c) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c)).cast("bigint")
