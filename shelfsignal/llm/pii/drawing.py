"""Column expressions that generate values of a given format from a pseudorandom ``seed``."""

from collections.abc import Callable
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    initcap,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftright,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from shelfsignal.llm.expressions import indices, let
from shelfsignal.llm.pii.scripts import SCRIPTS, GenderNames, Script

# Number of attempts that sample a real given name. Later attempts synthesize one, as the lists are quickly exhausted.
LISTED_NAME_ATTEMPTS = 2


def _random_int(seed: Column, position: Column | int, upper_bound: int) -> Column:
    return pmod(xxhash64(seed, lit(position)), lit(upper_bound)).cast("int")


def _random_char(alphabet: str, seed: Column, position: Column) -> Column:
    return substr(lit(alphabet), _random_int(seed, position, len(alphabet)) + 1, lit(1))


def _dispatch_by_script(text: Column, build_expr: Callable[[Script], Column]) -> Column:
    *others, fallback = SCRIPTS
    return coalesce(
        *(when(text.rlike(rf"\p{{Is{s.name}}}"), build_expr(s)) for s in others),
        build_expr(fallback),
    )


def split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate alternating elements of the two arrays into one string, starting with ``segments``."""
    return concat_ws(
        "",
        zip_with(segments, insertions, lambda left, right: concat_ws("", left, right)),
    )


def in_case_of(model: Column, character: Column) -> Column:
    return when(model.rlike(r"\p{Lu}"), upper(character)).otherwise(character)


def randomize_characters(value: Column, seed: Column, is_hex: bool = False) -> Column:
    """Replace digits with random digits and letters with random letters of the same script and case; keep the rest."""

    def replace_char(char: Column, position: Column) -> Column:
        if is_hex:
            letter = _random_char("abcdef", seed, position)
        else:
            letter = _dispatch_by_script(
                char,
                lambda script: _random_char(
                    script.consonants + script.vowels, seed, position
                ),
            )
        when_digit = when(char.rlike(r"\p{N}"), _random_char(digits, seed, position))
        return when_digit.when(
            char.rlike(r"\p{L}"), in_case_of(char, letter)
        ).otherwise(char)

    return concat_ws("", transform(split_characters(value), replace_char))


def randomize_after_prefix(prefix: str, value: Column, seed: Column) -> Column:
    """Preserve the leading match of the ``prefix`` regex and randomize the rest of the value."""
    anchored = rf"\A(?:{prefix})"
    return concat(
        regexp_extract(value, anchored, 0),
        randomize_characters(regexp_replace(value, anchored, ""), seed),
    )


def generate_ipv4_address(seed: Column) -> Column:
    """Generate an IPv4 address below the multicast range."""
    octets = [
        _random_int(seed, 0, 223) + 1,
        *(_random_int(seed, position, 256) for position in (1, 2, 3)),
    ]
    return concat_ws(".", *(octet.cast("string") for octet in octets))


def generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number with the same length and first digit, which identifies the network."""

    def append_check_digit(payload: Column) -> Column:
        def luhn_addend(digit: Column, position: Column) -> Column:
            return (
                when(position % 2 == 0, translate(digit, digits, "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        total = aggregate(
            transform(split_characters(reverse(payload)), luhn_addend),
            lit(0),
            lambda acc, x: acc + x,
        )
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    return let(
        randomize_after_prefix(".", F.left(number, length(number) - 1), seed),
        append_check_digit,
    )


def generate_iban(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and format, and valid ISO 7064 check digits."""
    country = F.left(number, lit(2))

    def add_check_digits(account: Column) -> Column:
        chars = split_characters(concat(account, country, lit("00")))
        values = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
        remainder = aggregate(
            values,
            lit(0),
            lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return let(randomize_characters(substr(number, lit(5)), seed), add_check_digits)


def _generate_name_stem(script: Script, seed: Column, attempt: Column) -> Column:
    """Generate a pronounceable name stem. Later attempts add syllables, so candidates are never exhausted."""

    def generate_syllable(i: Column) -> Column:
        return concat(
            _random_char(script.consonants, seed, 2 * i),
            _random_char(script.vowels, seed, 2 * i + 1),
        )

    return initcap(
        concat_ws("", transform(indices(2 + shiftright(attempt, 1)), generate_syllable))
    )


def generate_given_name(name: Column, seed: Column, attempt: Column) -> Column:
    """Generate a given name with the same script and gender as ``name``, which must be a listed given name."""

    def generate(script: Script, gender: GenderNames) -> Column:
        sampled = get(
            split(lit(" ".join(gender.given_names)), " "),
            _random_int(seed, 0, len(gender.given_names)),
        )
        synthetic = concat(
            _generate_name_stem(script, seed, attempt - LISTED_NAME_ATTEMPTS),
            lit(gender.given_ending),
        )
        return when(
            name.isin(*gender.given_names),
            when(attempt < LISTED_NAME_ATTEMPTS, sampled).otherwise(synthetic),
        )

    return coalesce(
        *(
            generate(script, gender)
            for script in SCRIPTS
            for gender in (script.female, script.male)
        )
    )


def generate_family_name(name: Column, seed: Column, attempt: Column) -> Column:
    """Generate a synthetic family name in the script of ``name``, preserving gender where family names mark it."""

    def generate(script: Script) -> Column:
        suffix = when(
            name.rlike(script.female_family_name), script.female.family_ending
        )
        return concat(
            _generate_name_stem(script, seed, attempt),
            suffix.otherwise(script.male.family_ending),
        )

    return _dispatch_by_script(name, generate)
