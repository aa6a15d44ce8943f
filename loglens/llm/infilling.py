"""Documents rewritten for fill-in-the-middle training.

A text is cut into units, each a word with the white space before it; white space at the
end is a unit of its own. Two cuts chosen by a hash of the document's id split the units
into prefix, middle and suffix, and markers tell the model which part follows:

- ``psm``: prefix marker, prefix, suffix marker, suffix, middle marker, middle;
- ``spm``: suffix marker, suffix, prefix marker, prefix, middle marker, middle;
- ``plain``: the text as it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import slices

#: All units of a text in one match, each kept as a repetition of group 1. The possessive
#: repetitions never give back what they took, so the search keeps no way back either.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")


@dataclass(frozen=True)
class Markers:
    """The strings that stand before the three parts. A text that holds one stays plain."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        all_three = (self.prefix, self.suffix, self.middle)
        overlap = any(a[-k:] == b[:k] for a in all_three for b in all_three for k in range(1, min(len(a), len(b))))
        if not all(all_three) or overlap or any(a in b for a, b in permutations(all_three, 2)):
            raise ValueError(f"markers must be told apart wherever they stand: {all_three}")


def cut_points(text: str, a: int, b: int) -> tuple[int, int, int]:
    """The number n of units of ``text``, and the characters before the cuts after
    ``a % (n + 1)`` and ``b % (n + 1)`` units, the smaller first."""
    ends = UNITS.fullmatch(text).ends(1)
    first, second = sorted((a % (len(ends) + 1), b % (len(ends) + 1)))
    return len(ends), ends[first - 1] if first else 0, ends[second - 1] if second else 0


def fill_in_middle(docs: DataFrame, percent: int = 50, spm_percent: int = 80, seed: int = 42,
                   markers: Markers = Markers()) -> DataFrame:
    """Rewrite about ``percent`` of 100 texts of ``docs`` (doc_id, text), ``spm_percent`` of
    100 of those as ``spm``, the others as ``psm``.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` (null for
    plain texts) and ``output``. The choice depends on ``seed`` and ``doc_id`` alone, so rows
    that repeat a doc_id get the same draws and a rerun gives the same result. A null text
    is empty, empty texts and texts that hold a marker stay plain, and a null doc_id draws
    as an empty one. Texts are matched whole, whatever their length; other columns are ignored.
    """
    def rewrite(doc_id: int | None, text: str) -> tuple[int, str, int | None, int | None, str]:
        drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        a, b, c, d = (int.from_bytes(drawn[i:i + 4]) for i in (0, 4, 8, 12))
        n, first, second = cut_points(text, a, b)
        if not text or c % 100 >= percent or any(m in text for m in (markers.prefix, markers.suffix, markers.middle)):
            return n, "plain", None, None, text
        prefix = markers.prefix + text[:first]
        suffix = markers.suffix + text[second:]
        form, head = ("spm", suffix + prefix) if d % 100 < spm_percent else ("psm", prefix + suffix)
        return n, form, first, second - first, head + markers.middle + text[first:second]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = part.column("doc_id")
                made = [rewrite(i, t or "") for i, t in zip(ids.to_pylist(), part.column("text").to_pylist(), strict=True)]
                n, form, prefix, middle, output = zip(*made, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column | str = "output", form: Column | str = "form", markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of, from the output and its form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    any_marker = "|".join(f"\\Q{m}\\E" for m in (markers.prefix, markers.suffix, markers.middle))
    part = F.split(output, any_marker, -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
