"""Word lists for detecting person names and character sets for generating synthetic names."""

from __future__ import annotations

from dataclasses import dataclass

# Common given names in Latin, Cyrillic and Greek script, excluding those that are ordinary words.
GIVEN_NAMES = {
    "female_name": """
        Aisha Alice Amanda Ana Anna Barbara Camille Carmen Catherine Chloé Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Nathalie Olivia Patricia
        Priya Sabine Sandra Sarah Sofia Sophie Susan
        Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία
    """.split(),
    "male_name": """
        Ahmed Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel
        David Diego François Hans Jacques James Javier Jean John José Joseph Juan Jürgen Kevin
        Klaus Luis Matthew Michael Miguel Mohammed Nicolas Omar Pablo Paul Pedro Peter Philippe
        Pierre Rahul Richard Robert Stefan Steven Thomas William
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
        Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης
    """.split(),
}

# Honorifics, keyed by the kind of given name they precede.
TITLES = {
    "female_name": "Frau Madame Miss Mme Mrs Ms Señora Sra".split(),
    "male_name": "Herr Monsieur Mr Señor Sr".split(),
    "given_name": "Dr Prof".split(),
}

# Self-introduction phrases. What follows is treated as a name even if it is not in GIVEN_NAMES.
INTRODUCTIONS = (
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mein name ist",
    "mi nombre es",
    "mon nom est",
    "my name is",
    "меня зовут",
)


@dataclass(frozen=True)
class Script:
    """A script's character range, plus the letters and suffixes used to generate names in it."""

    letters: str
    consonants: str
    vowels: str
    female_name: str
    male_name: str
    given_name: str
    female_family_name: str
    family_name: str


SCRIPTS = (
    Script(r"[Ѐ-ӿ]", "бвгдзклмнпрст", "аеиоу", "на", "мир", "ша", "нова", "нов"),
    Script(r"[Ͱ-Ͽ]", "βγδκλμνπρστ", "αειο", "νία", "νος", "νη", "πούλου", "πουλος"),
    Script(r"[a-zÀ-ɏ]", "bdfgklmnprstv", "aeiou", "na", "rio", "ren", "son", "son"),
)

# Suffixes of feminine family names in Cyrillic and Greek.
FEMALE_FAMILY_NAME_PATTERN = "(а|ая|ου|ού|η|ή)$"

# Character ranges of caseless scripts, mapped to common letters to use as replacements.
OTHER_LETTERS = {
    r"[א-ת]": "אבגדהלמנרשת",
    r"[ء-ي]": "ابتدرسعلمنهي",
    r"[ऄ-ह]": "कगचजतदनपबमरलस",
    r"[ぁ-ゖ]": "あかさたなはまやらわ",
    r"[ァ-ヺ]": "アカサタナハマヤラワ",
    r"[㐀-鿿]": "中大山川文明木林水田",
    r"[가-힣]": "가나다라마바사아자하",
}
