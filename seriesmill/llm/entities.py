"""Detect PII and secrets in text using regular expressions. No Python runs on executors.

A *mention* is a span of text. Mentions that differ only in formatting, such as a phone number with and
without parentheses, normalize to the same ``kind`` and ``value`` and so refer to the same *entity*.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    explode,
    format_string,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
)

# Common given names by script and gender, and honorifics. Either marks the words that follow as a name.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima
        Isabel Jane Jennifer Jessica Julia Laura Linda Lucia Margaret Maria Marie Mary Monika Olivia Patricia Priya
        Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego Jacques James Javier John Jorge
        Joseph Juan Klaus Louis Lukas Matthew Michael Miguel Pablo Paul Peter Pierre Richard Robert Stefan Thomas
        William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
}
SHORT_TITLES = "Dr Mlle Mme Mr Mrs Ms Prof Sra Srta".split()
TITLES = (
    "Frau Herr Madame Miss Monsieur Señor Señora Господин Госпожа Κυρία Κύριος".split()
)

# European country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT",
    28: "CY HU PL",
    31: "MT",
}

_LETTER_OR_DIGIT = r"A-Za-z0-9À-ӿ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_COUNTRY_CODE = r"\+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)[ .-]?"
_ANY_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{size - 4}}}"
    for size, countries in IBAN_COUNTRIES.items()
)
_HEX_GROUP = r"(?::\p{XDigit}{1,4}+)"
_SECRET_NAME = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']?[ \t]*+"""


class EntityPattern(NamedTuple):
    """Regexes for a mention: a non-sensitive prefix (``lead``) followed by the sensitive ``body``."""

    kind: str
    lead: str
    body: str


ENTITY_PATTERNS = (
    EntityPattern(
        "secret",
        _SECRET_NAME + r"""(?:=[ \t]*+["']?|:[ \t]*+(?:["']|(?=\S{0,99}\d)))""",
        r"""(?=[^\s"']{0,99}[A-Za-z0-9])[^\s"']{6,}+""",
    ),
    EntityPattern(
        "email",
        "",
        rf"(?<![{_LETTER_OR_DIGIT}])[{_LETTER_OR_DIGIT}][{_LETTER_OR_DIGIT}._%+-]{{0,63}}+"
        rf"@(?:[{_LETTER_OR_DIGIT}-]{{1,63}}+\.){{1,8}}[A-Za-zͰ-ӿ]{{2,24}}",
    ),
    EntityPattern("secret", "AKIA|ASIA", "[A-Z0-9]{16}"),
    EntityPattern(
        "secret", "gh[pousr]_|sk_live_|xox[abp]-", "[A-Za-z0-9][A-Za-z0-9-]{15,}+"
    ),
    EntityPattern(
        "secret", "Bearer ", r"(?=[\w.~+/-]{0,99}\d)[\w.~+/-]{19,}[A-Za-z0-9]"
    ),
    EntityPattern("iban", "", rf"(?=[A-Z]{{2}}\d)(?:{_ANY_IBAN})"),
    EntityPattern(
        "phone", f"(?:{_COUNTRY_CODE})?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern("phone", _COUNTRY_CODE, r"\(?\d(?:\)?[ .-]?\d){6,11}"),
    EntityPattern(
        "card", "", r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"
    ),
    EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern("ipv4", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern("ipv6", "", rf"\p{{XDigit}}{{1,4}}+{_HEX_GROUP}{{7}}"),
    # Match the compressed form only for public addresses, to avoid false positives in source code.
    EntityPattern(
        "ipv6", "", rf"[23]\p{{XDigit}}{{3}}{_HEX_GROUP}{{1,5}}:{_HEX_GROUP}{{1,5}}"
    ),
)
NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "name")

_ALTERNATIVES = "|".join(f"(?:{lead})(?:{body})" for _, lead, body in ENTITY_PATTERNS)
_ANY_ENTITY = f"(?<![A-Za-z0-9])(?:{_ALTERNATIVES})(?![A-Za-z0-9])"
# Every entity match contains one of these characters or prefixes, which are far cheaper to check than the full regex.
_FORMAT_CHARACTERS = "[0-9@=:_-]"
_FORMAT_STARTS = ("AKIA", "ASIA")

_NAME_WORD = r"(?: (?:\p{Lu}\. )?(?:\p{Lu}')?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)?)"
_NAME_PREFIXES = [
    *(rf"{title}\.?" for title in SHORT_TITLES),
    *TITLES,
    *sum(GIVEN_NAMES.values(), []),
]
_FULL_NAME = rf"(?=\p{{Lu}}\p{{L}}{{1,20}}+\.? \p{{Lu}})(?<!\p{{L}})(?:{'|'.join(_NAME_PREFIXES)}){_NAME_WORD}{{1,2}}"


def has_mentions(text: Column) -> Column:
    """Return whether the text contains any mention to replace. The result is never null."""
    passes_prefilter = reduce(
        or_, map(text.contains, _FORMAT_STARTS), text.rlike(_FORMAT_CHARACTERS)
    )
    return coalesce(
        (passes_prefilter & text.rlike(_ANY_ENTITY)) | text.rlike(_FULL_NAME),
        lit(False),
    )


def with_mentions(texts: DataFrame) -> DataFrame:
    """Add the ``mentions`` in each row's ``text``, in order, and the ``gaps`` before, between and after them.

    Each word of a detected full name is matched throughout that text, so "Ms Quill" also flags a standalone "Quill".
    """
    full_names = array_join(regexp_extract_all("text", lit(_FULL_NAME), 0), " ")
    name_words = array_except(
        regexp_extract_all(full_names, lit(r"\p{L}{2,}"), 0), lit(SHORT_TITLES + TITLES)
    )
    with_names = texts.select(
        "*", explode(array(array_join(name_words, "|"))).alias("names")
    )
    name_pattern = format_string(
        r"|(?<!\p{L})(?:%s|%s)(?!\p{L})", "names", upper("names")
    )
    pattern = concat(
        lit(_ANY_ENTITY), when(col("names") != "", name_pattern).otherwise("")
    )
    return with_names.withColumns(
        {
            "mentions": regexp_extract_all("text", pattern, 0),
            "gaps": split("text", pattern),
        }
    )


def with_entity(mentions: DataFrame) -> DataFrame:
    """Add the ``body``, ``kind`` and normalized ``value`` of each ``mention``. ``value`` is null if a checksum fails."""
    mention = col("mention")
    kind = col("kind")
    body = col("body")

    def parse_mention(pattern: EntityPattern) -> Column:
        anchored_regex = rf"\A(?:{pattern.lead})({pattern.body})\z"
        return when(
            mention.rlike(anchored_regex),
            array(lit(pattern.kind), regexp_extract(mention, anchored_regex, 1)),
        )

    parsed = coalesce(*map(parse_mention, ENTITY_PATTERNS), array(lit("name"), mention))
    normalized_number = regexp_replace(body, "[^0-9A-Z]", "")
    value = (
        when((kind == "card") & (luhn_remainder(normalized_number) != 0), None)
        .when((kind == "iban") & (iban_remainder(normalized_number) != 1), None)
        .when(kind.isin(*NUMERIC_KINDS), normalized_number)
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(body))
        .otherwise(body)
    )
    parsed_mentions = mentions.select("*", explode(array(parsed)).alias("parts"))
    parsed_mentions = parsed_mentions.withColumns(
        {"kind": col("parts")[0], "body": col("parts")[1]}
    ).drop("parts")
    return parsed_mentions.withColumn("value", value)


def split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum of a payment card number, which is 0 if the number is valid."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        aggregate(
            transform(split_characters(reverse(digits)), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum of an IBAN without spaces, which is 1 if it is valid. Letters A-Z map to 10-35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    return aggregate(
        split_characters(concat(substr(iban, lit(5)), left(iban, lit(4)))),
        lit(0),
        update_remainder,
    )
