"""Fingerprints of texts as hash trees over sections, paragraphs and pieces.

A section ends at an empty line and a paragraph at a line end.  Within a paragraph a
piece ends with a sentence, or after ``PIECE`` characters.  Every node's hash covers the
hashes below it, so equal texts, and only those, have equal roots; where two trees
differ, the branches whose hashes are missing from the other tree lead to the edits.

A fingerprint is one string: the root, then each section after ``|``, each of its
paragraphs after ``;`` and each of their pieces after ``,``.  The root is kept whole and
the others are shortened, which is enough to compare two documents.

Everything is built from Spark's own functions, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Most characters of a piece.
PIECE = 80
#: Hexadecimal digits kept of every hash but the root.
DIGITS = 8
_SECTION_END = r"(?<=\n\r?\n)(?![\r\n])"
_PARAGRAPH = r"[^\n]*+\n|[^\n]++"
_PIECE = rf"[^.!?]{{1,{PIECE}}}+(?:[.!?]++\s*+)?+|[.!?]++\s*+"


def _parts(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _over(hashes: Column) -> Column:
    """The hash of a node with these hashes below it."""
    return F.sha2(F.array_join(hashes, ""), 256)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null counts as empty, and an empty text has a root only."""
    def paragraph(hashes: Column) -> Column:
        own = _over(hashes)
        shown = F.array_join(F.transform(hashes, lambda h: F.left(h, F.lit(DIGITS))), ",")
        return F.struct(own.alias("hash"), F.concat(F.lit(";"), F.left(own, F.lit(DIGITS)), F.lit(","), shown).alias("shown"))

    def section(paragraphs: Column) -> Column:
        own = _over(paragraphs["hash"])
        return F.struct(own.alias("hash"), F.concat(F.lit("|"), F.left(own, F.lit(DIGITS)), F.array_join(paragraphs["shown"], "")).alias("shown"))

    def tree(whole: Column) -> Column:
        pieces = F.transform(F.split(whole, _SECTION_END, -1), lambda s: F.transform(
            _parts(s, _PARAGRAPH), lambda p: F.transform(_parts(p, _PIECE), lambda piece: F.sha2(piece, 256))))
        return F.transform(F.transform(pieces, lambda s: F.transform(s, paragraph)), section)

    def root(sections: Column) -> Column:
        return F.concat(_over(sections["hash"]), F.array_join(sections["shown"], ""))

    whole = F.coalesce(text, F.lit(""))
    return F.when(whole == "", F.sha2(F.lit(""), 256)).otherwise(F.get(F.transform(F.array(tree(whole)), root), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """Share of nodes that two fingerprints have in common, 0 to 1; only equal texts reach 1."""
    def nodes(found: Column) -> Column:
        return F.array_distinct(F.split(found, "[|;,]"))

    both = F.struct(nodes(one).alias("a"), nodes(other).alias("b"))
    return F.get(F.transform(F.array(both), lambda n: 2 * F.size(F.array_intersect(n["a"], n["b"])) / (F.size(n["a"]) + F.size(n["b"]))), F.lit(0))


def changes(old: Column, new: Column) -> Column:
    """Where ``new`` holds text that ``old`` lacks: structs of ``section`` and ``paragraph``, both from 0.

    Only sections whose hash ``old`` lacks are looked into.  Text that moved is no
    change; neither is text that was only taken away.
    """
    known = F.split(old, "[|;,]")

    def paragraphs(section: Column, number: Column) -> Column:
        hashes = F.transform(F.split(section, ";"), lambda p: F.left(p, F.lit(DIGITS)))
        found = F.transform(hashes, lambda h, i: F.struct(number.alias("section"), (i - 1).alias("paragraph"), F.array_contains(known, h).alias("known")))
        return F.filter(found, lambda p: (p["paragraph"] >= 0) & ~p["known"] & ~F.array_contains(known, F.get(hashes, F.lit(0))))

    sections = F.split(new, r"\|")
    found = F.flatten(F.transform(F.slice(sections, 2, F.size(sections)), paragraphs))
    return F.transform(found, lambda p: F.struct(p["section"].alias("section"), p["paragraph"].alias("paragraph")))
