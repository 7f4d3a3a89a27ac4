"""Pseudonymisation of personal data (PII) with synthetic values of the same kind. Uses no Python UDFs.

Unlike masking, this keeps the text natural. Entities map one-to-one to surrogates across the corpus, so
references stay consistent. Surrogates are derived from a keyed hash: runs are reproducible with the key,
and guesses at the original values cannot be verified without it.
"""

import hmac
import string
from functools import reduce
from itertools import chain, count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    format_string,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    map_contains_key,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    sequence,
    sha2,
    split,
    str_to_map,
    substr,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from seriesmill.llm.corpus import save_step
from seriesmill.llm.entities import (
    CASE_INSENSITIVE_KINDS,
    GIVEN_NAMES,
    NUMERIC_KINDS,
    split_characters,
    has_mentions,
    iban_remainder,
    luhn_remainder,
    with_entity,
    with_mentions,
)
from seriesmill.operators.ordering import get_latest_rows
from seriesmill.operators.skew import join_skewed_lookup

# After this many collisions, a format's value space is nearly exhausted. Each further retry adds one character.
FORMAT_PRESERVING_ATTEMPTS = 6


class Script(NamedTuple):
    """A writing system's character pattern, letters for generating words, and gendered name suffixes."""

    pattern: str
    consonants: str
    vowels: str
    endings: str


SCRIPTS = (
    Script(
        r"\p{IsCyrillic}",
        "бвгдзклмнпрст",
        "аеиоу",
        "ова|ева|ина|ская|ов|ев|ин|ский|а|я",
    ),
    Script(r"\p{IsGreek}", "βγδθκλμνπρτφ", "αεηιο", "ος|ου|ης|ας|η|α"),
    Script(r"\p{IsHan}", "王李张刘陈杨黄赵周吴徐孙", "明华文安平宁晨雨", "$^"),
    Script(r"\p{L}", "bcdfghklmnprstvz", "aeiou", "a|o"),
)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace every PII mention in ``text`` with a surrogate, preserving rows and columns.

    Numbers keep their digit grouping, cards and IBANs get valid checksums, and IBANs keep their country code.
    Email addresses use reserved example domains. A known given name maps to another of the same gender and
    script; other names keep their script, case and suffix.

    Null texts and texts without mentions are unchanged. Text length is unlimited. Each input row, including
    duplicates, produces one output row; no ID is required. Other columns pass through, and empty input gives
    empty output.
    """

    def with_text(text: Column) -> Column:
        return col("row").withField("text", text).alias("row")

    # Materialise and join only the texts with mentions; the rest pass through unchanged.
    rows = docs.selectExpr("string(text) AS text", "struct(*) AS row")
    clean_rows = rows.filter(~has_mentions(col("text"))).select(with_text(col("text")))
    pii_rows = with_mentions(rows.filter(has_mentions(col("text"))))
    pii_rows = pii_rows.select(
        monotonically_increasing_id().alias("id"),
        with_text(lit("")),
        "mentions",
        "gaps",
    )
    pii_rows = save_step(pii_rows, "affected-texts")
    mentions = pii_rows.select("id", posexplode("mentions").alias("place", "mention"))
    mentions = save_step(with_entity(mentions), "mentions")
    surrogates = assign_surrogates(mentions.filter("value IS NOT NULL"), key)

    replacements = join_skewed_lookup(
        mentions, surrogates, ["kind", "value"], by="id", how="left"
    )
    replacements = replacements.withColumn("replacement", _apply_mention_format())
    edits = replacements.groupBy("id").agg(
        expr("sort_array(collect_list((place, replacement))).replacement AS fillers")
    )
    rewritten_row = with_text(_interleave(col("gaps"), coalesce("fillers", array())))
    return clean_rows.union(
        pii_rows.join(edits, "id", "left").select(rewritten_row)
    ).select("row.*")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign one ``surrogate`` to each distinct (``kind``, ``value``) pair.

    A candidate is rejected if it collides with another entity's surrogate or with a real value in the corpus.
    Known given names are only permuted, so they skip the second check. Rejected entities are retried until
    all have a surrogate.
    """
    if not key:
        raise ValueError("surrogates need a key")
    pending = save_step(entities.select("kind", "value").distinct(), "entities")
    used_values = pending.toDF("kind", "surrogate")
    assignments = []
    is_given_name = (col("kind") == "name") & map_contains_key(
        _build_given_name_map(key), col("value")
    )
    for attempt in count():
        candidates = _generate_candidates(pending, key, attempt).withColumn(
            "is_listed", is_given_name
        )
        available = candidates.join(
            used_values.withColumn("is_listed", lit(False)),
            ["kind", "surrogate", "is_listed"],
            "anti",
        )
        accepted = get_latest_rows(
            available, ["kind", "surrogate"], ["is_listed", "value"]
        ).select("kind", "value", "surrogate")
        assignments.append(save_step(accepted, "surrogates"))
        pending = save_step(
            pending.join(assignments[-1], ["kind", "value"], "anti"), "entities"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
        used_values = used_values.union(assignments[-1].select("kind", "surrogate"))


def _generate_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    # Query plans are logged, so embed a derived key rather than the caller's secret.
    salt = lit(_hmac_sha256(key, "surrogates"))
    kind = col("kind")
    value = col("value")
    seed = col("seed")
    extra_length = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
    template = concat(value, lit("1" * extra_length))
    card = concat(
        left(value, lit(1)), _randomize_characters(substr(template, lit(3)), seed)
    )
    name = coalesce(
        try_element_at(_build_given_name_map(key), value),
        _generate_name(value, salt, attempt, extra_length),
    )
    surrogate = (
        when(kind == "name", name)
        .when(kind == "email", _generate_email(value, seed, salt, extra_length))
        .when(
            kind == "card",
            concat(
                card,
                ((10 - luhn_remainder(concat(card, lit("0")))) % 10).cast("string"),
            ),
        )
        .when(kind == "iban", _generate_iban(template, seed))
        .when(kind == "phone", _randomize_characters(template, seed, digits="23456789"))
        .when(kind == "ssn", _randomize_characters(template, seed, digits="1234578"))
        .when(kind == "ipv4", _generate_ipv4(value, seed, extra_length))
        .when(
            kind == "ipv6",
            concat(
                left(value, lit(1)),
                _randomize_characters(substr(template, lit(2)), seed),
            ),
        )
        .otherwise(_randomize_characters(template, seed))
    )
    seeded = entities.withColumn(
        "seed", sha2(concat_ws(":", salt, lit(attempt), kind, value), 384)
    )
    return seeded.select("kind", "value", explode(array(surrogate)).alias("surrogate"))


def _randomize_characters(
    template: Column, seed: Column, digits: str = string.digits
) -> Column:
    """Randomize every digit and letter, preserving script, case, punctuation and hexadecimal format."""

    def randomize(is_hex: bool) -> Column:
        def randomize_char(char: Column, position: Column) -> Column:
            script_alphabets = (
                when(char.rlike(script.pattern), script.consonants + script.vowels)
                for script in SCRIPTS
            )
            letters = (
                when(char.rlike("[a-fA-F]"), "abcdef")
                if is_hex
                else coalesce(*script_alphabets)
            )
            replacement = _pick_character(
                coalesce(when(char.between("0", "9"), digits), letters, char),
                seed,
                position,
            )
            return when(char == lower(char), replacement).otherwise(upper(replacement))

        return array_join(transform(split_characters(template), randomize_char), "")

    return when(template.rlike(r"^[\p{XDigit}:-]+$"), randomize(is_hex=True)).otherwise(
        randomize(is_hex=False)
    )


def _generate_email(
    value: Column, seed: Column, salt: Column, extra_length: int
) -> Column:
    """Generate an email address. Addresses with the same domain get the same surrogate domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    label = _randomize_characters(
        substring_index(domain, ".", 1), sha2(concat(salt, domain), 384)
    )
    reserved_suffix = concat(
        lit(".example"), regexp_extract(domain, r"\.(com|net|org)$", 0)
    )
    return concat(
        _randomize_characters(concat(local_part, lit("1" * extra_length)), seed),
        lit("@"),
        label,
        reserved_suffix,
    )


def _generate_iban(template: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code, a new account number and valid check digits."""
    country = left(template, lit(2))
    number = _randomize_characters(substr(template, lit(5)), seed)
    return format_string(
        "%s%02d%s",
        country,
        98 - iban_remainder(concat(country, lit("00"), number)),
        number,
    )


def _generate_ipv4(value: Column, seed: Column, extra_length: int) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count.

    After repeated collisions, allow any digit count, and as a last resort append a fifth octet.
    """

    def generate_octet(original: Column, position: Column) -> Column:
        min_value = element_at(
            lit([1, 1, 1] if extra_length else [1, 10, 100]), length(original)
        )
        max_value = element_at(
            lit([254, 254, 254] if extra_length else [9, 99, 223]), length(original)
        )
        return (
            min_value + pmod(xxhash64(seed, position), max_value - min_value + 1)
        ).cast("string")

    octets = split(
        concat(value, lit(".1" * (extra_length // (4 * FORMAT_PRESERVING_ATTEMPTS)))),
        r"\.",
    )
    return array_join(transform(octets, generate_octet), ".")


def _generate_name(
    value: Column, salt: Column, attempt: int, extra_length: int
) -> Column:
    """Generate a name with a new stem and the original suffix.

    The seed excludes the suffix, so inflected forms of a family name stay related.
    """

    def generate_for_script(script: Script) -> Column:
        suffix = regexp_extract(value, f"(?<=..)(?:{script.endings})$", 0)
        stem = left(value, length(value) - length(suffix))
        seed = sha2(concat_ws(":", salt, lit(attempt), stem), 384)

        def pick_letter(pos_from_end: Column) -> Column:
            return _pick_character(
                when(pos_from_end % 2 == 1, script.consonants).otherwise(script.vowels),
                seed,
                pos_from_end,
            )

        positions = sequence(greatest(length(stem), lit(4)) + extra_length, lit(1))
        return when(
            value.rlike(script.pattern),
            concat(array_join(transform(positions, pick_letter), ""), suffix),
        )

    return coalesce(*map(generate_for_script, SCRIPTS))


def _build_given_name_map(key: str) -> Column:
    """Map each known given name to another of the same gender and script using a keyed cyclic permutation."""
    cycles = [
        sorted(map(str.lower, names), key=lambda name: _hmac_sha256(key, name))
        for names in GIVEN_NAMES.values()
    ]
    name_pairs = chain.from_iterable(pairwise([*cycle, cycle[0]]) for cycle in cycles)
    return str_to_map(
        lit(",".join(f"{name}:{surrogate}" for name, surrogate in name_pairs))
    )


def _apply_mention_format() -> Column:
    """Format ``surrogate`` with the prefix, digit grouping and case of the original ``mention``."""
    mention, kind, body, surrogate = map(col, ("mention", "kind", "body", "surrogate"))
    is_uppercase = (body == upper(body)) & (body != lower(body))
    formatted = (
        when(surrogate.isNull(), body)
        .when(
            kind.isin(*NUMERIC_KINDS),
            _interleave(split(body, "[0-9A-Z]"), split_characters(surrogate)),
        )
        .when(kind.isin(*CASE_INSENSITIVE_KINDS) & is_uppercase, upper(surrogate))
        .when(kind == "name", initcap(surrogate))
        .otherwise(surrogate)
    )
    return concat(left(mention, length(mention) - length(body)), formatted)


def _interleave(gaps: Column, replacements: Column) -> Column:
    return concat_ws(
        "",
        zip_with(
            gaps, replacements, lambda gap, replacement: concat_ws("", gap, replacement)
        ),
    )


def _pick_character(alphabet: Column, seed: Column, position: Column) -> Column:
    return substr(
        alphabet,
        pmod(xxhash64(seed, position), length(alphabet)).cast("int") + 1,
        lit(1),
    )


def _hmac_sha256(key: str, message: str) -> str:
    return hmac.digest(key.encode(), message.encode(), "sha256").hex()
