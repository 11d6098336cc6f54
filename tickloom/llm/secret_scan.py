"""Secret scanning with a random forest to filter false positives, using only built-in functions.

High-recall regexes extract candidates. A forest trained on labelled findings then scores each
one by its length, character transitions, dictionary coverage, path and surrounding words. The
trees are evaluated with array functions, so a scan is one pass over the text without a shuffle.
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    sqrt,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tickloom.llm.columns import let, literal_array, make_struct
from tickloom.llm.secret_features import (
    CONTEXT_CHARS,
    CREDENTIAL_NAME_PATTERN,
    extract_features,
)
from tickloom.session import materialize

REDACTED = "[SECRET]"

_KEY_LABEL = r"[A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADERS = (
    r"(?:\s{1,16}+(?:Version|Comment|Proc-Type|DEK-Info): (?:(?!-----).)*+)*+"
)
# The body stops at the next five dashes, which avoids searching for the end of an unterminated key.
_KEY_BODY = r"(?:[\w\s+/=:,\\]++|-(?!----))*+"
# A truncated key ends at the first space or tab within a line, unless more key data follows.
_TRUNCATED_KEY_BODY = r"(?:[\w+/=\\]++|[\r\n]\s*+|[ \t]++(?=[\w+/]{40}))*+"
_PRIVATE_KEY_BLOCK = rf"-----BEGIN {_KEY_LABEL}{_KEY_HEADERS}(?:{_KEY_BODY}-----END {_KEY_LABEL}|{_TRUNCATED_KEY_BODY})"
_ASSIGNMENT_PREFIX = r"[=:][ \t]*+"
_ASSIGNED_VALUE = rf"""{_ASSIGNMENT_PREFIX}(?:["'](?!\w+://)[^\s"']{{8,}}+|(?!(?:\w+:)?//)[^\s"'@&,;()<>]{{8,}}+)"""
_JWT = r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]++"
_LONG_TOKEN = (
    r"""(?=[\w+/-]{20})(?=[0-9]|.[a-z_+/-]*+[A-Z0-9])[\w+/-]++(?:==?+(?![\w"']))?"""
)
# Matches a private key block, any assigned value, or a long token other than a lowercase word.
CANDIDATE_PATTERN = (
    rf"{_PRIVATE_KEY_BLOCK}|{_ASSIGNED_VALUE}|(?<![\w+/-])(?:{_JWT}|{_LONG_TOKEN})"
)

_CREDENTIAL_NAME = (
    rf"""(?<![\w.-])(?=[\w.-]++["'\] \t]*+[=:])(?>[\w.-]*?(?i:{CREDENTIAL_NAME_PATTERN}))[\w.-]*+"""
    r"""["'\] \t]*+[=:](?:[=>]++(?=[ \t"']))?+[ \t]*+"""
)
_CREDENTIAL_PREFIX = rf"""{_CREDENTIAL_NAME}(?:"{{3}}|'{{3}}|["'])?+"""
_QUOTED_VALUE = r"""(?<=")(?:[^"\\\r\n]++|\\.?)++|(?<=')(?:[^'\\\r\n]++|\\.?|'')++"""
# An unquoted value may stop at the end of the line, at whitespace or at a delimiter. The two
# shorter variants also match later assignments on the same line.
_UNQUOTED_VALUES = (
    r"\S(?:[ \t]*+\S)*+",
    rf"(?!{_CREDENTIAL_NAME})\S++",
    rf"""(?!{_CREDENTIAL_NAME})[^\s"'&,;(){{}}<>]++""",
)
# One pattern per variant, matching a credential's value regardless of its length or padding.
_CREDENTIAL_PATTERNS = tuple(
    rf"""{_CREDENTIAL_PREFIX}(?:{_QUOTED_VALUE}|(?<!["']){value})"""
    for value in _UNQUOTED_VALUES
)

_FINDING_COLUMNS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class TreeNode:
    """A decision tree node that branches to `low` if `feature` is at most `limit`, else to `high`.

    A leaf points to itself and has a `vote` of 1 if it predicts a secret.
    """

    low: int
    high: int
    feature: int = 0
    limit: float = 0.0
    vote: int = 0


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest, stored as a flat list of nodes and the index of each tree's root."""

    nodes: Sequence[TreeNode]
    roots: Sequence[int]
    depth: int

    def score(self, features: Column) -> Column:
        """Return the fraction of trees that classify a feature array as a secret."""
        return self.scores(array(features))[0]

    def scores(self, feature_arrays: Column) -> Column:
        """Return the `score` of each feature array, evaluating the node literal only once."""
        node_schema = "low: int, high: int, feature: int, limit: double, vote: int"
        nodes = literal_array(list(map(asdict, self.nodes)), node_schema)

        def compute_scores(nodes: Column) -> Column:
            return transform(
                feature_arrays,
                lambda features: self._votes(nodes, features) / len(self.roots),
            )

        return let(nodes, compute_scores)

    def _votes(self, nodes: Column, features: Column) -> Column:
        def descend(node_index: Column, _: Column) -> Column:
            node = nodes[node_index]
            is_low = features[node["feature"]] <= node["limit"]
            return when(is_low, node["low"]).otherwise(node["high"])

        def add_vote(votes: Column, root: Column) -> Column:
            leaf = aggregate(array_repeat(lit(0), self.depth), root, descend)
            return votes + nodes[leaf]["vote"]

        return aggregate(lit(list(self.roots)), lit(0), add_vote)


def train_secret_forest(
    findings: DataFrame,
    max_findings: int = 100_000,
    n_trees: int = 25,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on labelled (value, before, after, path, is_secret) rows.

    At most `max_findings` rows are sampled by hash, so the same findings produce the same forest
    regardless of partitioning. Findings with a null label or value are ignored; other nulls become
    empty strings. Raises ValueError unless both classes are present.
    """
    valid_df = findings.select(*_FINDING_COLUMNS, "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    sample_df = (
        valid_df.fillna("")
        .orderBy(xxhash64(lit(seed), *valid_df.columns))
        .limit(max_findings)
    )
    features = array_to_vector(_build_feature_array(*map(col, _FINDING_COLUMNS))).alias(
        "features"
    )
    label = col("is_secret").cast("double").alias("label")
    train_df = materialize(sample_df.select(features, label))
    if tuple(train_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("Training needs both confirmed secrets and false positives")
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.4",
        seed=seed,
    ).fit(train_df)
    nodes = []
    roots = [_parse_tree(tree.toDebugString, nodes) for tree in forest.trees]
    return SecretForest(nodes, roots, max_depth)


def score_findings(findings: DataFrame, forest: SecretForest) -> DataFrame:
    """Add the forest's `score` to (value, before, after, path) rows, e.g. from another scanner."""
    input_cols = (coalesce(name, lit("")) for name in _FINDING_COLUMNS)
    return findings.withColumn("score", forest.score(_build_feature_array(*input_cols)))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each document's full `text` for secrets and add `findings` and `redacted` columns.

    `findings` holds a (start, end, score, is_secret) struct per candidate. Offsets are zero-based
    code points, with `end` exclusive. Candidates may overlap, but those nested in a longer secret
    are omitted. A candidate is a secret if its share of tree votes is at least `threshold`. `path`
    names the column with the document's file or origin; a null or omitted path is treated as empty.
    A null text has no findings and stays null. Rows are scanned independently.
    """
    scanned_df = docs.withColumn("findings", _scan_text(forest, path, threshold))
    return scanned_df.withColumns(
        {name: col("findings")[name] for name in ("findings", "redacted")}
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Redact secrets in `text`, preserving all rows and all other columns."""
    return docs.withColumn("text", _scan_text(forest, path, threshold)["redacted"])


def _scan_text(forest: SecretForest, path: str | None, threshold: float) -> Column:
    text = coalesce("text", lit(""))
    path_col = coalesce(path, lit("")) if path else lit("")

    def build_features(candidate: Column) -> Column:
        return _build_feature_array(
            candidate["value"], candidate["before"], candidate["after"], path_col
        )

    def build_finding(candidate: Column, score: Column) -> Column:
        is_secret = score >= threshold
        return make_struct(
            start=candidate["start"],
            end=candidate["end"],
            score=score,
            is_secret=is_secret,
        )

    def score_candidates(candidates: Column) -> Column:
        scores = when(
            F.size(candidates) > 0, forest.scores(transform(candidates, build_features))
        )
        return zip_with(candidates, scores.otherwise(array()), build_finding)

    def build_result(findings: Column) -> Column:
        secrets = F.filter(findings, lambda finding: finding["is_secret"])
        return make_struct(findings=findings, redacted=let(secrets, _redact_spans))

    generic_matches = _extract_candidates(
        text, CANDIDATE_PATTERN, rf"""^{_ASSIGNMENT_PREFIX}["']?"""
    )
    variants = (
        _extract_candidates(text, pattern, f"^{_CREDENTIAL_PREFIX}")
        for pattern in _CREDENTIAL_PATTERNS
    )
    credential_matches = when(
        text.rlike(_CREDENTIAL_NAME), concat(*variants)
    ).otherwise(array())
    candidates = let(
        sort_array(concat(generic_matches, credential_matches)), _deduplicate_sorted
    )
    return let(_drop_nested_findings(let(candidates, score_candidates)), build_result)


def _extract_candidates(text: Column, pattern: str, prefix: str) -> Column:
    """Return (start, end, value, before, after) for each `pattern` match, excluding `prefix`."""

    def locate_candidates(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]

        def build_candidate(end: Column, index: Column) -> Column:
            preceding_text = concat_ws("", get(values, index - 1), gaps[index])
            return make_struct(
                start=end - length(values[index]),
                end=end,
                value=values[index],
                before=right(_collapse_whitespace(preceding_text), lit(CONTEXT_CHARS)),
                after=left(gaps[index + 1], lit(CONTEXT_CHARS)),
            )

        lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            let(lengths, lambda lengths: _accumulate(lengths, operator.add)),
            build_candidate,
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        let(
            matches,
            lambda matches: _split_on_candidates(text, pattern, prefix, matches),
        ),
        locate_candidates,
    )


def _split_on_candidates(
    text: Column, pattern: str, prefix: str, matches: Column
) -> Column:
    """Split text into candidate `values` and the `gaps` before, between and after them."""
    gaps = when(F.size(matches) > 0, split(text, pattern)).otherwise(array(text))

    def append_match_prefix(gap: Column, match: Column) -> Column:
        return concat_ws("", gap, regexp_extract(match, prefix, 0))

    return make_struct(
        values=transform(matches, lambda match: regexp_replace(match, prefix, "")),
        gaps=zip_with(gaps, matches, append_match_prefix),
    )


def _collapse_whitespace(text: Column) -> Column:
    """Collapse runs of spaces and tabs so padding cannot push a value's name out of its context."""
    return regexp_replace(text, r"[ \t]{2,}+", " ")


def _build_feature_array(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    return array(
        *extract_features(value, _collapse_whitespace(before), after, path).values()
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(
        ordered, lambda item, index: ~item.eqNullSafe(get(ordered, index - 1))
    )


def _drop_nested_findings(findings: Column) -> Column:
    """Sort findings by offset, keep the top score per span, and drop spans nested in a secret."""

    def with_sort_key(finding: Column) -> Column:
        return make_struct(
            start=finding["start"],
            end=-finding["end"],
            score=-finding["score"],
            found=finding,
        )

    def drop_nested(ordered: Column) -> Column:
        def filter_findings(max_secret_ends: Column) -> Column:
            def should_keep(finding: Column, index: Column) -> Column:
                previous = get(ordered, index - 1)
                is_duplicate = (previous["start"] == finding["start"]) & (
                    previous["end"] == finding["end"]
                )
                return (index == 0) | ~is_duplicate & (
                    finding["end"] > get(max_secret_ends, index - 1)
                )

            return F.filter(ordered, should_keep)

        secret_ends = transform(
            ordered, lambda finding: finding["end"] * finding["is_secret"].cast("int")
        )
        return let(
            let(secret_ends, lambda ends: _accumulate(ends, greatest)), filter_findings
        )

    return let(sort_array(transform(findings, with_sort_key))["found"], drop_nested)


def _redact_spans(secrets: Column) -> Column:
    """Redact `secrets` in `text`, merging overlaps. Start and end offsets must be ascending."""

    # UTF-32 uses four bytes per code point, so slicing does not scan from the start of the text.
    def redact(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # Decoding strips one leading byte order mark, so prepend one to preserve the text's own.
            chunk = substring(encoded, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

        def redact_segment(secret: Column, index: Column) -> Column:
            previous_end = zeroifnull(get(secrets, index - 1)["end"])
            segment = concat(decode_slice(previous_end, secret["start"]), lit(REDACTED))
            return when(secret["start"] >= previous_end, segment)

        suffix = decode_slice(
            element_at(secrets, -1)["end"], shiftright(length(encoded), 2)
        )
        return concat(array_join(transform(secrets, redact_segment), ""), suffix)

    encoded = encode(make_valid_utf8("text"), "UTF-32")
    return when(F.size(secrets) > 0, let(encoded, redact)).otherwise(col("text"))


def _accumulate(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan with `combine`, in chunks because each append copies the array."""
    size = F.size(values)
    chunk_size = ceil(sqrt(size + 1)).cast("int")

    def append_value(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def append_chunk(acc: Column, start: Column) -> Column:
        chunk_totals = aggregate(
            F.slice(values, start, chunk_size), F.slice(acc, -1, 1), append_value
        )
        return concat(acc, F.slice(chunk_totals, 2, chunk_size))

    chunk_starts = sequence(lit(1), size + 1, chunk_size)
    return F.slice(
        aggregate(chunk_starts, array(lit(0)).cast("array<int>"), append_chunk), 2, size
    )


def _parse_tree(debug_string: str, nodes: list[TreeNode]) -> int:
    """Parse a tree's debug string, append its nodes to `nodes`, and return the root's index."""
    lines = iter(
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", debug_string)
    )

    def parse_node() -> int:
        feature, threshold, vote = next(lines)
        if vote:
            nodes.append(TreeNode(len(nodes), len(nodes), vote=int(vote)))
        else:
            nodes.append(
                TreeNode(parse_node(), parse_node(), int(feature), float(threshold))
            )
        return len(nodes) - 1

    return parse_node()
