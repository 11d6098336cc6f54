"""Synthetic labelled training data for teams that have not yet triaged their own findings.

Every value is generated from a hash of its row number; none is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    printf,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    translate,
    unhex,
    xxhash64,
)

from tickloom.functions.payloads import with_columns_no_pushdown
from tickloom.llm.columns import literal_table
from tickloom.llm.secret_features import COMMON_WORDS

# Value templates: printf formats filled from `format_args` in `generate_synthetic_findings`.
_HEX_TOKENS = ("%1$.32s", "%1$.40s", "%1$.64s", "%1$.40S", "%1$.24s")
_RANDOM_TOKENS = ("%2$.24s", "%2$.32s", "%2$.48s", "%3$.40s", "%3$.43s=")
_SHORT_IDS = ("%2$.8s", "%2$.10s", "%2$.12s", "%2$.16s")
_UUID = ("%1$.8s-%4$.4s-4%1$.3s-a%4$.3s-%1$.12s",)
_PROVIDER_TOKENS = (
    "AKIA%2$.16S",
    "AIza%2$.35s",
    "ghp_%2$.36s",
    "xoxb-%4$.12s-%2$.24s",
    "sk_live_%2$.24s",
    "sk-%2$.48s",
    "eyJ%2$.33s.eyJ%3$.60s.%2$.43s",
    "-----BEGIN PRIVATE KEY-----\n%3$.64s\n%2$.64s\n-----END PRIVATE KEY-----",
)
_PASSWORDS = (
    "%2$.10s",
    "%2$.14s!",
    "%7$.7s%4$.3s!",
    "%7$.1S%7$.6s#%4$.4s",
    "%5$s%4$.2s%7$.4S",
)
_TYPED_PASSWORDS = (
    "%7$.5s%4$.1s",
    "%7$.6s%4$.2s",
    "%7$.4s%4$.3s",
    "%2$.5s%4$.1s",
    "%7$.1S@%7$.5s%4$.4s!",
    "%7$.1S%7$.5s%4$.4s&%2$.4s",
    "%2$.3s(%4$.2s;%7$.2S<%1$.2s",
    "%7$.1S%7$.4s %4$.2s %2$.5s!",
    "%7$.1S%7$.3s%4$.1s %7$.5s %2$.4s%4$.2s#",
)
_PASSPHRASES = ("%7$.7s %7$.5s %5$s %7$.6s", "%7$.1S%7$.4s %4$.1s %7$.7s %7$.4s!")
_PLACEHOLDERS = (
    "your_%5$s_%6$s_here",
    "YOUR-%5$S-%6$S",
    "${%5$S_%6$S}",
    "<%5$s-%6$s>",
    "xxxxxxxxxxxxxxxx%4$.4s",
    "sk-xxxxxxxxxxxxxxxxxxxxxxxx",
    "AKIA%2$.9SEXAMPLE",
    "00000000000000000000000000000000",
    "************",
)
_IDENTIFIERS = (
    "%5$s_%6$s_%5$s_v%4$.1s",
    "%5$s.%6$s.%5$s",
    "%5$S_%6$S_%4$.2s",
    "%5$s%6$s",
    "/%5$s/%6$s/%4$.4s/%7$.8s",
    "%7$.6s-%5$s-%6$s-%4$.4s",
    "%7$.9s",
    "%7$.20s%4$.2s",
    "%7$.12s.",
)
_NUMBERS = ("%4$.20s", "%4$.10s", "20%4$.2s-01-15T10:%4$.2s:00Z")
_LITERALS = (
    "None",
    "null",
    "true",
    "False",
    "Bearer",
    "{",
    "%4$.1s",
    "%4$.3s",
    "%5$s",
    "%5$s,",
)
_CODE = (
    'os.environ["%5$S_%6$S"]',
    "os.environ[",
    "get_%5$s()",
    "self.%5$s",
    "%5$s(%6$s, %4$.1s);",
)
_PROSE = (
    "%7$.3s",
    "%7$.6s",
    "%7$.1S%7$.4s",
    "%7$.1S%7$.4s %5$.1S%7$.7s",
    "%7$.5s of the %5$s, %7$.3s %7$.8s.",
    "%7$.4s %7$.7s in %4$.4s and the %7$.5s %6$s was %7$.9s",
)
# Rest-of-line candidates that merely contain a secret; the secret is a separate candidate.
_LINES = (
    "Bearer %2$.40s",
    "Bearer %2$.44s' %5$s",
    "%1$.40s and the %7$.6s %5$s",
    "%7$.3s the %5$s of %2$.36s is %7$.6s",
    "%7$.4s a %6$s on sk_live_%2$.24s to the %7$.5s of our %5$s",
    "use the %5$s %2$.48s when %7$.3s is in the %6$s and not %7$.7s",
    '%4$.2s,"%5$s":"%2$.8s"}',
    "%7$.4s, %6$s='%2$.6s %4$.2s!')",
    "%4$.1s;%5$s=%2$.9s",
)

# Context templates as (text before, text after) pairs, with a `{}` placeholder for the key name.
_ASSIGNMENTS = (
    ('%7$.6s {} = "', '" %6$s'),
    ("\n{}: ", "\n%5$s: %6$s"),
    ("export {}=", "\n"),
    ('"{}": "', '",'),
    ("%5$s({}='", "')"),
    ("the {} is ", " and %7$.5s"),
)
_CREDENTIAL_NAMES = (
    "token",
    "api_key",
    "SECRET_KEY",
    "password",
    "client_secret",
    "AUTH_TOKEN",
)
_NON_SECRET_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "request_id",
    "etag",
    "integrity",
    "public_key",
)


def _build_assignment_contexts(*names: str) -> list[tuple[str, str]]:
    return [
        (before.format(name), after) for name in names for before, after in _ASSIGNMENTS
    ]


_CREDENTIAL_CONTEXTS = [
    *_build_assignment_contexts(*_CREDENTIAL_NAMES),
    ("Authorization: Bearer ", "\n"),
]
_QUOTED_CONTEXTS = [
    context for context in _CREDENTIAL_CONTEXTS if context[0][-1] in "\"'"
]
_UNQUOTED_CONTEXTS = [
    context for context in _CREDENTIAL_CONTEXTS if context not in _QUOTED_CONTEXTS
]
_CONNECTION_STRING_CONTEXTS = [("postgres://%5$s:", "@%6$s.example/%5$s")]
_NON_SECRET_CONTEXTS = [
    *_build_assignment_contexts(*_NON_SECRET_NAMES),
    ("commit ", "\n"),
    ("data:image/png;base64,", '"'),
]
_URL_CONTEXTS = [("https://%5$s.example/%6$s?v=", "&%5$s"), ("https://%5$s.", " %6$s")]
_GENERIC_CONTEXTS = [
    *_build_assignment_contexts("%7$.5s"),
    *[("%7$.5s of %7$.3s ", " %7$.7s."), ("", "")] * 3,
]

_CONFIG_PATHS = (".env", "config/%5$s.yaml", "deploy/credentials")
_TEST_PATHS = ("tests/%7$.6s.py", "docs/%7$.6s.md", "examples/%7$.6s.js")
_OTHER_PATHS = ("src/%7$.6s.py", "%7$.5s", "")
_ALL_PATHS = _CONFIG_PATHS + _TEST_PATHS + _OTHER_PATHS

# Each spec is (is_secret label, value templates, context templates, path templates).
_EXAMPLE_SPECS = (
    (True, _HEX_TOKENS + _UUID, _CREDENTIAL_CONTEXTS, _ALL_PATHS),
    (True, _RANDOM_TOKENS, _CREDENTIAL_CONTEXTS, _ALL_PATHS),
    (True, _PROVIDER_TOKENS, _CREDENTIAL_CONTEXTS[:6] + _GENERIC_CONTEXTS, _ALL_PATHS),
    (True, _PASSWORDS, _CREDENTIAL_CONTEXTS, _CONFIG_PATHS + _OTHER_PATHS),
    (
        True,
        _PASSWORDS + _RANDOM_TOKENS,
        _CONNECTION_STRING_CONTEXTS,
        _CONFIG_PATHS + _OTHER_PATHS,
    ),
    (True, _RANDOM_TOKENS, _GENERIC_CONTEXTS, _CONFIG_PATHS),
    (True, _TYPED_PASSWORDS, _CREDENTIAL_CONTEXTS, _CONFIG_PATHS + _OTHER_PATHS),
    (
        True,
        _TYPED_PASSWORDS + _PASSPHRASES * 3,
        _QUOTED_CONTEXTS,
        _CONFIG_PATHS + _OTHER_PATHS,
    ),
    (
        False,
        _HEX_TOKENS + _UUID + _RANDOM_TOKENS,
        _NON_SECRET_CONTEXTS + _URL_CONTEXTS * 8,
        _ALL_PATHS,
    ),
    (False, _HEX_TOKENS + _UUID + _NUMBERS, _GENERIC_CONTEXTS, _ALL_PATHS),
    (False, _RANDOM_TOKENS + _PASSWORDS, _GENERIC_CONTEXTS, _TEST_PATHS + _OTHER_PATHS),
    (
        False,
        _PASSWORDS,
        _CREDENTIAL_CONTEXTS + _CONNECTION_STRING_CONTEXTS * 8,
        _TEST_PATHS,
    ),
    (
        False,
        _PLACEHOLDERS + _IDENTIFIERS,
        _CREDENTIAL_CONTEXTS + _CONNECTION_STRING_CONTEXTS * 4,
        _ALL_PATHS,
    ),
    (False, _IDENTIFIERS + _NUMBERS, _GENERIC_CONTEXTS + _URL_CONTEXTS, _ALL_PATHS),
    (False, _LITERALS + _CODE, _CREDENTIAL_CONTEXTS, _ALL_PATHS),
    (False, _PROSE, _UNQUOTED_CONTEXTS, _ALL_PATHS),
    (False, _LINES, _UNQUOTED_CONTEXTS, _ALL_PATHS),
    (False, _SHORT_IDS, _URL_CONTEXTS, _ALL_PATHS),
    (
        False,
        _PASSWORDS + _TYPED_PASSWORDS,
        _NON_SECRET_CONTEXTS + _URL_CONTEXTS * 8,
        _ALL_PATHS,
    ),
)


def generate_synthetic_findings(
    spark: SparkSession, per_recipe: int = 400, seed: int = 0
) -> DataFrame:
    """Generate (value, before, after, path, is_secret) rows of fake secrets and hard negatives."""
    specs = literal_table(
        spark,
        [
            dict(zip(("is_secret", "values", "places", "paths"), spec))
            for spec in _EXAMPLE_SPECS
        ],
        "is_secret: boolean, values: array<string>, places: array<array<string>>, "
        "paths: array<string>",
    )
    examples = specs.withColumn("number", explode(sequence(lit(1), lit(per_recipe))))
    row_hash = xxhash64(lit(seed), *examples.columns).cast("string")
    examples = with_columns_no_pushdown(examples, noise=sha2(row_hash, 512))

    def choose(options: Column | Sequence[str], salt: str) -> Column:
        options = (
            options
            if isinstance(options, Column)
            else split(lit(" ".join(options)), " ")
        )
        return options[pmod(F.hash("noise", lit(salt)), size(options))]

    base64 = regexp_replace(F.base64(unhex("noise")), r"\s", "")
    random_letters = translate("noise", "0123456789abcdef", "aeiouaetnrslmdhk")
    format_args = (
        col("noise"),
        regexp_replace(base64, "[+/=]", ""),
        base64,
        regexp_replace(reverse("noise"), "[a-f]", ""),
        choose(COMMON_WORDS, "first word"),
        choose(COMMON_WORDS, "second word"),
        random_letters,
    )
    context = choose(col("places"), "place")
    templates = {
        "value": choose(col("values"), "value"),
        "before": context[0],
        "after": context[1],
        "path": choose(col("paths"), "path"),
    }
    text_cols = {
        name: printf(template, *format_args) for name, template in templates.items()
    }
    return with_columns_no_pushdown(examples, **text_cols).select(
        *text_cols, "is_secret"
    )
