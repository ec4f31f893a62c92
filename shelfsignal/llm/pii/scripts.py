"""Alphabets and personal names for the Unicode scripts used in surrogate generation."""

from dataclasses import dataclass


@dataclass(frozen=True)
class GenderNames:
    """Common given names for one gender, and the suffixes that mark synthetic names as that gender."""

    given_names: tuple[str, ...]
    given_ending: str
    family_ending: str


@dataclass(frozen=True)
class Script:
    """A Unicode script. ``female_family_name`` is a regex matching feminine family names."""

    name: str
    consonants: str
    vowels: str
    female: GenderNames
    male: GenderNames
    female_family_name: str


def _build_gender_names(
    given_names: str, given_ending: str, family_ending: str
) -> GenderNames:
    return GenderNames(tuple(given_names.split()), given_ending, family_ending)


LATIN = Script(
    "Latin",
    consonants="bcdfghjklmnprstvwz",
    vowels="aeiou",
    female=_build_gender_names(
        "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
        "Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie Mary Monika Olivia Patricia Sarah Sophie Susan",
        "na",
        "son",
    ),
    male=_build_gender_names(
        "Andrew Antonio Bob Carlos Charles Daniel David François George Hans Jacques James Javier John José Joseph "
        "Juan Klaus Luis Matthew Michael Miguel Nicolas Pablo Paul Peter Pierre Richard Robert Stefan Thomas William",
        "rio",
        "son",
    ),
    female_family_name="(?!)",
)
CYRILLIC = Script(
    "Cyrillic",
    consonants="бвгдзклмнпрстф",
    vowels="аеиоу",
    female=_build_gender_names(
        "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "на",
        "нова",
    ),
    male=_build_gender_names(
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        "слав",
        "нов",
    ),
    female_family_name="[ая]$",
)
GREEK = Script(
    "Greek",
    consonants="βγδζθκλμνπρτφχ",
    vowels="αεηιο",
    female=_build_gender_names(
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία", "νία", "πούλου"
    ),
    male=_build_gender_names(
        "Ανδρέας Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        "νός",
        "πουλος",
    ),
    female_family_name="[^ς]$",
)

# Latin must come last because it is the fallback for unlisted scripts.
SCRIPTS = (CYRILLIC, GREEK, LATIN)
GIVEN_NAMES = tuple(
    name
    for script in SCRIPTS
    for name in script.female.given_names + script.male.given_names
)
HONORIFICS = tuple(
    "Mr Mr. Mrs Mrs. Ms Ms. Dr Dr. Prof. Herr Frau Monsieur Madame Mme Señor Señora Sr. Sra.".split()
)
