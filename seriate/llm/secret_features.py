"""Candidate patterns and classifier features for secret detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, greatest, lit, lower, regexp_replace

_SECRET_NAMES = "password|passwd|passphrase|pwd|secret|token|key|credential|bearer|auth"

# Patterns in precedence order, with no capture groups. The cheapest lookbehind comes first.
CANDIDATE_PATTERN = "|".join(
    [
        # A PEM private key block.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\s\S]{0,20000}?-----END [A-Z ]{11,31}-----",
        # A value assigned to a credential-like name.
        r"""(?<=[=:"' ])(?<=[=:] ?["']?)"""
        rf"""(?<=(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?)[^\s"',;]{{5,}}[^\s"',;.]""",
        # The password in a URL.
        r"(?<=:)(?<=://[\w.-]{1,64}:)[^\s@/]{4,}+(?=@)",
        # A signed JSON Web Token (JWT).
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
        # Any long run of base64 or base64url characters.
        r"(?<![\w+/-])[\w+/-]{16,}+={0,2}",
    ]
)

# Documented prefixes of common key formats.
_ISSUER_PREFIX_PATTERN = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}$|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_"
    r"|sk-|npm_|hf_|eyJ|-----BEGIN)"
)
_BENIGN_NAMES = (
    "commit|sha|md5|hash|checksum|digest|integrity|etag|uuid|guid|version|build|_id"
)

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
    abstract access account admin api app application auth base buffer build cache change class
    client code config connection content context controller create data database default delete
    demo dummy element enter env error event example factory fake field file format function get
    handler header here host http image index info input insert item key library list local login
    manager message method model module name none null number object option output page pass
    password path placeholder private project property provider public read redacted replace
    request required resource response sample secret server service session set settings source
    static string system test text the this time token type update user util value view with word
    write your
""".split()


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a feature array of doubles from a candidate, its surrounding text and its file path."""
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def follows_keyword(keywords: str) -> Column:
        return lower(before).rlike(rf"(?:{keywords})\w{{0,8}}(?: is)?\W{{0,5}}$")

    longest_first = sorted(DICTIONARY, key=len, reverse=True)
    feature_cols = [
        length,
        # Transitions: letters and digits, lower and upper case, vowels and consonants, repeats.
        match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_ratio(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio(r"(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"),
        match_ratio(r"(.)(?=\1)"),
        # Character classes and format.
        match_ratio(r"\d"),
        match_ratio(r"[A-Z]"),
        match_ratio(r"[^A-Za-z\d]"),
        value.rlike(r"^\p{XDigit}+$"),
        value.rlike(r"^[$<{%]|[(\[]"),
        value.rlike(_ISSUER_PREFIX_PATTERN),
        match_ratio(f"(?i){'|'.join(longest_first)}"),
        # File path.
        path.rlike(r"(?i)test|spec|fixture|example|sample|docs?/|\.md$"),
        path.rlike(r"(?i)lock|\.sum$|checksum|changelog|\.log$"),
        path.rlike(r"(?i)\.env|config|settings|credential|secret|deploy|\.pem$"),
        # Surrounding context.
        follows_keyword(_SECRET_NAMES)
        | (before.rlike(r"://[\w.-]+:$") & after.startswith("@")),
        follows_keyword(_BENIGN_NAMES),
        before.rlike(r"""[=:] ?["']?$"""),
        concat(before, after).rlike(r"(?i)\b(?:dummy|fake|placeholder|replace)\b"),
    ]
    return array(*(feature.cast("double") for feature in feature_cols))
