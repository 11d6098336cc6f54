"""License scanning as an exact set-similarity join, in built-in functions only.

A window of words matches a template if it contains enough of the template's distinct words, so
wrapping and comment marks do not matter. A template's `reach` is its length rounded up to a power
of two. Its windows are twice that long and may start anywhere.

Candidates are blocks of three times the reach that start at every multiple of it, so each window
lies whole inside the block in whose first third it starts. Words are ordered by the number of
documents that have them, rarest first. A block with a match must then share a word from the first
few of both sides, so only these prefixes are joined; length and positional filters (Xiao, Wang, Lin
and Yu, 2008) discard more pairs before the overlap of each window is counted. None of the filters
loses a match.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
)

from tickloom.functions.payloads import with_columns_no_pushdown
from tickloom.llm.columns import ascii_lower, literal_table, make_struct, sanitize_text
from tickloom.llm.license_texts import PHRASES, TEMPLATES
from tickloom.session import materialize_as_table

# Words are runs of ASCII letters, digits and anything beyond ASCII. The other characters are listed
# one by one, which Java tests in a single table lookup; it would try ranges one after the other.
LICENSE_WORD_PATTERN = (
    "[^" + "".join(rf"\x{at:02x}" for at in range(128) if not chr(at).isalnum()) + "]++"
)
# The index, which repeats a template's words for each word of its prefix, is broadcast.
MAX_INDEX_WORDS = 5_000_000


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """(doc_id, template, label, start, containment) for every window that matches a template.

    `templates` are (label, text), and `template` is a position among them. `start` is the window's
    first word, from 0. Windows are listed if that is a word of the template; any other window holds
    no more than the next such one. `containment`, at least `threshold`, is the share of the
    template's distinct words that are in the window. Null and empty texts match nothing.
    """
    index = _TemplateIndex(docs, templates, threshold)
    return index.join(_words(docs).withColumn("blocks", index.blocks()), "doc_id")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """(doc_id, n_words, mentions, labels, score) for every document.

    `mentions` has a (start, label) for each place where the words of one of `phrases` stand in a
    row. `labels` are the sorted, distinct labels of mentions and of `license_matches`, and `score`
    is the best containment among the matches, or 0. A null or empty text has no words, mentions or
    labels. Each row gets its own result, even with a repeated or null doc_id. Other columns are
    ignored, and an empty corpus gives no rows.
    """
    index = _TemplateIndex(docs, templates, threshold)
    summaries = _words(docs).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _find_phrase_matches(phrases).alias("mentions"),
        index.blocks().alias("blocks"),
    )
    summaries = materialize_as_table(summaries, "license-blocks")
    outcome = collect_set("label").alias("matched"), F.max("containment").alias("best")
    matched = index.join(summaries, "row").groupBy("row").agg(*outcome)
    labels = array_union(col("mentions")["label"], coalesce("matched", array()))
    return summaries.join(matched, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        sort_array(labels).alias("labels"),
        zeroifnull("best").alias("score"),
    )


@dataclass(frozen=True)
class _Template:
    """A template's distinct words as ascending ranks, and how many of them a window must have."""

    template: int
    label: str
    reach: int
    wanted: list[int]
    needed: int

    def prefix(self) -> list[int]:
        return self.wanted[: len(self.wanted) - self.needed + 1]


class _TemplateIndex:
    """The templates under the order that their words have in one corpus."""

    def __init__(
        self, docs: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
    ):
        texts = [_split(text) for _, text in templates]
        if not (texts and all(texts) and 0 < threshold <= 1):
            raise ValueError(
                "Give templates that have words, and a threshold in (0, 1]"
            )
        self._order = _sort_by_document_frequency(docs, sorted(set().union(*texts)))
        ranks = {word: rank for rank, word in enumerate(self._order, 1)}
        self._templates = []
        for number, ((label, _), words) in enumerate(zip(templates, texts)):
            wanted = sorted({ranks[word] for word in words})
            needed = math.ceil(Fraction(str(threshold)) * len(wanted))
            reach = 1 << (len(words) - 1).bit_length()
            self._templates.append(_Template(number, label, reach, wanted, needed))
        if (
            sum(len(each.prefix()) * len(each.wanted) for each in self._templates)
            > MAX_INDEX_WORDS
        ):
            raise ValueError(
                "These templates are too many or too long; scan for them in portions"
            )

    def blocks(self) -> Column:
        """(reach, start, ranked) for each block of `words` with a word of some template's prefix.

        `ranked` has the rank of each of the block's words in turn, or 0 if no template has it.
        """
        prefixes = defaultdict(set)
        for template in self._templates:
            prefixes[template.reach].update(
                self._order[rank - 1] for rank in template.prefix()
            )
        blocks = concat(
            *(self._blocks_with(words, reach) for reach, words in prefixes.items())
        )
        promising = arrays_overlap(
            "words", _word_array_literal(sorted(set().union(*prefixes.values())))
        )
        return when(promising, blocks)

    def join(self, summaries: DataFrame, key: str) -> DataFrame:
        """The matches among each row's `blocks`, under the row's `key`."""
        fields = (
            "template: int, label: string, reach: int, wanted: array<int>, needed: int"
        )
        entries = [
            {**asdict(template), "template_place": place, "rank": rank}
            for template in self._templates
            for place, rank in enumerate(template.prefix())
        ]
        index = literal_table(
            summaries.sparkSession, entries, f"{fields}, template_place: int, rank: int"
        )
        ranks = sort_array(array_distinct(array_remove("ranked", 0)))
        blocks = summaries.select(key, inline("blocks")).withColumn("ranks", ranks)
        probes = blocks.select("*", posexplode("ranks").alias("block_place", "rank"))

        size, needed = F.size("ranks"), col("needed")
        long_enough = size >= needed
        in_block_prefix = col("block_place") <= size - needed
        # A pair is counted at the first word that it shares, which must leave room for the rest.
        is_first_shared = ~arrays_overlap(
            F.slice("wanted", 1, col("template_place")), "ranks"
        )
        room = least(
            size - col("block_place"), F.size("wanted") - col("template_place")
        )
        pairs = probes.join(broadcast(index), ["reach", "rank"])
        candidates = pairs.filter(
            long_enough & in_block_prefix & (room >= needed) & is_first_shared
        )
        candidates = candidates.filter(
            F.size(array_intersect("ranks", "wanted")) >= needed
        )

        openings = posexplode(F.slice("ranked", 1, col("reach"))).alias(
            "offset", "opening"
        )
        windows = candidates.select("*", openings)
        window = F.slice("ranked", col("offset") + 1, 2 * col("reach"))
        overlap = F.size(array_intersect(window, "wanted"))
        start = (col("start") + col("offset")).alias("start")
        containment = (overlap / F.size("wanted")).alias("containment")
        matches = windows.filter(
            array_contains("wanted", col("opening")) & (overlap >= needed)
        )
        return matches.select(key, "template", "label", start, containment)

    def _blocks_with(self, prefix_words: set[str], reach: int) -> Column:
        order = _word_array_literal(self._order)

        def covering(place: Column) -> Column:
            start = place - place % reach
            return sequence(greatest(start - 2 * reach, lit(0)), start, lit(reach))

        def rank(word: Column) -> Column:
            known = word.isin(self._order)
            return when(known, array_position(order, word).cast("int")).otherwise(0)

        def block(start: Column) -> Column:
            ranked = transform(F.slice("words", start + 1, 3 * reach), rank)
            return make_struct(reach=lit(reach), start=start, ranked=ranked)

        hits = transform(
            "words", lambda word, at: when(word.isin(sorted(prefix_words)), at)
        )
        starts = flatten(transform(array_compact(hits), covering))
        return transform(array_distinct(starts), block)


def _split(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


def _word_array_literal(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def _words(docs: DataFrame) -> DataFrame:
    words = regexp_extract_all(
        ascii_lower(sanitize_text("text")), lit(LICENSE_WORD_PATTERN), 0
    )
    return with_columns_no_pushdown(docs.select("doc_id", "text"), words=words)


def _sort_by_document_frequency(
    docs: DataFrame, vocabulary: Sequence[str]
) -> list[str]:
    """The templates' words by how many documents have them. No other word can be in an overlap."""
    present = explode(array_intersect("words", _word_array_literal(vocabulary))).alias(
        "word"
    )
    counts = dict(_words(docs).select(present).groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _find_phrase_matches(phrases: Mapping[str, str]) -> Column:
    def places(words: list[str], label: str) -> Column:
        def mention(word: Column, start: Column) -> Column:
            whole = F.slice("words", start + 1, len(words)) == _word_array_literal(
                words
            )
            found = make_struct(start=start.cast("long"), label=lit(label))
            return when((word == words[0]) & whole, found)

        mentions = array_compact(transform("words", mention))
        return when(array_contains("words", words[-1]), mentions).otherwise(none)

    none = array().cast("array<struct<start: long, label: string>>")
    found = (places(_split(phrase), label) for phrase, label in phrases.items())
    return sort_array(concat(none, *found))
