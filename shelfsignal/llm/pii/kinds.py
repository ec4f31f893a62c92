"""PII kinds: how each is detected and normalized, and how its surrogates are generated and formatted.

Every regex quantifier is bounded or possessive, so matching time is linear in the text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
    zip_with,
)

from shelfsignal.llm.expressions import find_all
from shelfsignal.llm.pii import drawing
from shelfsignal.llm.pii.scripts import GIVEN_NAMES, HONORIFICS

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
NAME_WORD = rf"(?:O['’]|Ma?c)?\p{{Lu}}\p{{Ll}}{{1,30}}+(?:-\p{{Lu}}\p{{Ll}}{{1,30}}+)?{WORD_END}"


@dataclass(frozen=True)
class SurrogateContext:
    """Inputs for generating a surrogate. ``seed_of`` returns the keyed seed for a part shared by several values."""

    value: Column
    seed: Column
    attempt: Column
    seed_of: Callable[[Column], Column]


class PiiKind:
    """Base class for PII kinds. By default, mentions are not normalized and surrogates preserve character classes."""

    name: str
    pattern: str

    def value(self, mention: Column) -> Column:
        """Return the normalized value shared by all mentions of the same entity."""
        return mention

    def surrogate(self, context: SurrogateContext) -> Column:
        """Generate a surrogate value of this kind."""
        return drawing.randomize_characters(context.value, context.seed)

    def spell(self, surrogate: Column, mention: Column) -> Column:
        """Format the surrogate to match the original mention."""
        return surrogate


class Email(PiiKind):
    """Case-insensitive email addresses. The TLD is preserved, and addresses sharing a host share a surrogate host."""

    name = "email"
    pattern = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"

    def value(self, mention):
        return lower(mention)

    def surrogate(self, context):
        user, host, tld = (
            regexp_extract(context.value, r"(.*@)(.*)(\..*)", group)
            for group in (1, 2, 3)
        )
        return concat(
            drawing.randomize_characters(user, context.seed),
            drawing.randomize_characters(host, context.seed_of(host)),
            tld,
        )

    def spell(self, surrogate, mention):
        cased = zip_with(
            drawing.split_characters(mention),
            drawing.split_characters(surrogate),
            drawing.in_case_of,
        )
        return concat_ws("", cased)


class GroupedNumber(PiiKind):
    """A number normalized by stripping separators. A ``prefix`` match is excluded from the value and left unchanged."""

    prefix = r"\A"

    def value(self, mention):
        return regexp_replace(self._body(mention), "[^0-9A-Z]", "")

    def spell(self, surrogate, mention):
        body = drawing.interleave(
            split(self._body(mention), "[0-9A-Z]"), drawing.split_characters(surrogate)
        )
        return concat(regexp_extract(mention, self.prefix, 0), body)

    def _body(self, mention: Column) -> Column:
        return regexp_replace(mention, self.prefix, "")


class Card(GroupedNumber):
    """Card numbers. The check digit is not validated, since a mistyped number still leaks most of the real one."""

    name = "card"
    pattern = r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"

    def surrogate(self, context):
        return drawing.generate_card_number(context.value, context.seed)


class Iban(GroupedNumber):
    name = "iban"
    pattern = (
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){2,6}(?: ?\d{1,3})?"
    )

    def surrogate(self, context):
        return drawing.generate_iban(context.value, context.seed)


class SocialSecurityNumber(GroupedNumber):
    name = "ssn"
    pattern = r"\d{3}-\d\d-\d{4}"


class Phone(GroupedNumber):
    """North American phone numbers, and others that start with a country code. The country code is preserved."""

    name = "phone"
    pattern = (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}"
    )
    prefix = r"\A\+(?:\d{1,3}(?=\D)|[17]|\d\d)"


class Ipv4Address(PiiKind):
    name = "ipv4"
    _OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
    pattern = rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"

    def surrogate(self, context):
        return drawing.generate_ipv4_address(context.seed)


class Ipv6Address(PiiKind):
    """Global unicast addresses, in full or compressed notation."""

    name = "ipv6"
    _GROUP = r"(?::\p{XDigit}{1,4}+)"
    pattern = rf"[23]\p{{XDigit}}{{3}}(?:{_GROUP}{{7}}|{_GROUP}{{1,5}}:{_GROUP}{{1,5}})"

    def value(self, mention):
        return lower(mention)

    def surrogate(self, context):
        return drawing.randomize_characters(context.value, context.seed, is_hex=True)


class AccessKey(PiiKind):
    """Access keys identified by a well-known prefix, which is preserved."""

    name = "access_key"
    _PREFIX = "A[KS]IA|gh[opsur]_|xox[abp]-|sk-"
    pattern = rf"A[KS]IA[A-Z\d]{{16}}|(?:{_PREFIX})(?=[\w-]{{0,40}}\d)[\w-]{{20,}}+"

    def surrogate(self, context):
        return drawing.randomize_after_prefix(self._PREFIX, context.value, context.seed)


class Secret(PiiKind):
    """Secrets detected from context: long quoted hex strings, or values assigned to a name such as ``password``."""

    name = "secret"
    pattern = (
        r"""(?=[\w+/-]{12})(?:(?<=["'])\p{XDigit}{32,}+(?=["'])"""
        r"""|(?=[\w+/-]{0,40}\d)(?<=(?i:token|secret|password|key)["']? ?[=:] ?["']?)[\w+/-]++)"""
    )

    def surrogate(self, context):
        hex_surrogate = drawing.randomize_characters(
            context.value, context.seed, is_hex=True
        )
        return when(context.value.rlike(r"\A\p{XDigit}++\z"), hex_surrogate).otherwise(
            super().surrogate(context)
        )


class GivenName(PiiKind):
    name = "given_name"
    pattern = "|".join(GIVEN_NAMES)

    def surrogate(self, context):
        return drawing.generate_given_name(context.value, context.seed, context.attempt)


class FamilyName(PiiKind):
    """Any word of a person's name that is not a listed given name."""

    name = "family_name"
    pattern = NAME_WORD

    def surrogate(self, context):
        return drawing.generate_family_name(
            context.value, context.seed, context.attempt
        )


# If several kinds match at the same position, the first one takes precedence.
CONTEXT_FREE_KINDS = (
    Email(),
    AccessKey(),
    Iban(),
    Card(),
    SocialSecurityNumber(),
    Ipv4Address(),
    Ipv6Address(),
    Phone(),
)
NAME_KINDS = (GivenName(), FamilyName())
PII_KINDS = (*CONTEXT_FREE_KINDS, *NAME_KINDS, Secret())


def extract_name_words(text: Column | str) -> Column:
    """Extract the distinct words of personal names that follow an honorific or start with a listed given name."""
    honorifics = "|".join(HONORIFICS).replace(".", r"\.")
    given_names = "|".join(GIVEN_NAMES)
    # Consume an inner honorific with its period, which would otherwise end the match before the next name.
    name_pattern = (
        rf"(?:{honorifics}|{given_names})(?: (?:(?:{honorifics})(?= )|{NAME_WORD}))++"
    )
    names = find_all(
        text, rf"(?=\p{{Lu}}\p{{L}}{{1,15}}+\.? \p{{Lu}}){WORD_START}{name_pattern}"
    )
    return array_except(
        flatten(transform(names, lambda name: split(name, " "))), lit(list(HONORIFICS))
    )


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex matching every PII mention in a text, including standalone occurrences of its ``name_words``."""
    static_pattern = "|".join(
        [*(kind.pattern for kind in CONTEXT_FREE_KINDS), Secret.pattern]
    )
    return concat(
        lit(f"{WORD_START}(?:"),
        concat_ws("|", lit(static_pattern), name_words),
        lit(f"){WORD_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return the name of a mention's kind. A mention matching no pattern on its own is a context-detected secret."""
    matches = (
        when(mention.rlike(rf"\A(?:{kind.pattern})\z"), kind.name)
        for kind in CONTEXT_FREE_KINDS + NAME_KINDS
    )
    return coalesce(*matches, lit(Secret.name))


def dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    """Return the ``build_expr`` result for the kind named in each row's ``kind`` column."""
    return coalesce(
        *(when(col("kind") == kind.name, build_expr(kind)) for kind in PII_KINDS)
    )
