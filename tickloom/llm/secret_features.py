"""Features for distinguishing real credentials from false positives."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    zeroifnull,
)

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 48

# Words commonly used in identifiers, settings and placeholders.
COMMON_WORDS = tuple("""
    access account action address admin api app auth base buffer build cache change check class
    client cloud code config connection content context count create data date debug default demo
    dummy element enable env error event example factory fake field file filter format frame get
    group handler header here home host image index info input insert item key label layer level
    link list load local login main manager max message method min model module name network node
    number object option order output page param pass password path placeholder port private process
    product project property public query read release replace report request resource response
    result sample secret server service session set setting size source start state static status
    store stream string system table target test text time token type update url user util value
    version view window word work write your
    """.split())

# Key names that indicate a credential, and those that indicate a non-secret high-entropy value.
CREDENTIAL_NAME_PATTERN = r"key|token|secret|passw|pwd|pass\b|credential|auth|bearer"
NON_SECRET_NAME_PATTERN = (
    r"commit|revision|sha\d|md5|hash|checksum|digest|integrity|etag|uuid|guid|(?<![a-z])id\b"
    r"|version|base64|public"
)
PLACEHOLDER_PATTERN = (
    r"example|sample|dummy|fake|placeholder|your|change_?me|xxxx|\*\*\*|\$\{|\{\{|^<"
)

# Documented prefixes of provider-issued keys, JWTs and private key files.
PROVIDER_PREFIX_PATTERN = (
    r"^(?:A[KS]IA[A-Z0-9]{16}|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_"
    r"|eyJ|-----BEGIN)"
)

TEST_PATH_PATTERN = r"test|example|sample|fixture|mock|docs?/|readme|\.lock$"
CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|credential|secret|\.(?:ya?ml|ini|properties|pem)$"
)


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build feature columns from a candidate `value`, its surrounding text and its file `path`."""
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def has_key_name(name_pattern: str) -> Column:
        return before.rlike(rf"(?i)(?:{name_pattern})\w{{0,8}}(?: is)?[^\w\n]{{0,8}}\z")

    n_class_runs = regexp_count(value, lit("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"))
    dictionary_pattern = "|".join(sorted(COMMON_WORDS, key=len, reverse=True))
    features = {
        "length": length,
        "class_transitions": (n_class_runs - 1) / length,
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "digit_share": match_ratio("[0-9]"),
        "upper_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio("[0-9a-fA-F-]"),
        "separator_share": match_ratio("[_./-]"),
        "words": regexp_count(value, lit(r"[^ \t]++")),
        "blank_share": match_ratio(r"[ \t]"),
        "vowel_share": match_ratio("(?i)[aeiou]"),
        "dictionary_coverage": match_ratio(dictionary_pattern, lower(value)),
        "issued_prefix": value.rlike(PROVIDER_PREFIX_PATTERN),
        "placeholder": value.rlike(f"(?i){PLACEHOLDER_PATTERN}"),
        "inner_assignment": value.rlike(r"""[\s,;]["']?\w++["']?[ \t]*+[=:]"""),
        "test_path": path.rlike(f"(?i){TEST_PATH_PATTERN}"),
        "settings_path": path.rlike(f"(?i){CONFIG_PATH_PATTERN}"),
        "assigned": before.rlike(r"""[=:][ \t]*["']?\z"""),
        "quoted": before.rlike(r"""["']\z"""),
        "credential_name": has_key_name(CREDENTIAL_NAME_PATTERN),
        "harmless_name": has_key_name(NON_SECRET_NAME_PATTERN),
        "in_url": before.rlike(r"://\S*\z"),
        "before_host": after.startswith("@"),
    }
    return {
        name: zeroifnull(feature.cast("double")) for name, feature in features.items()
    }
