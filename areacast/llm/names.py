"""Alphabets and common personal names by script, for detecting names and generating fake ones."""

from typing import NamedTuple


class Script(NamedTuple):
    """A script's letters and names. Most Latin-script languages have no gendered surname forms."""

    name: str
    consonants: str
    vowels: str
    female_names: list[str]
    male_names: list[str]
    female_surnames: list[str]
    male_surnames: list[str]

    @property
    def letters(self) -> str:
        return self.consonants + self.vowels


_LATIN_SURNAMES = (
    "Baker Becker Bernard Brown Clark Dubois Fischer Garcia Johnson Lopez Martinez Miller Moreau "
    "Rossi Schmidt Silva Smith Taylor Weber Wilson"
).split()
_CYRILLIC_SURNAMES = (
    "Волков Иванов Козлов Кузнецов Морозов Новиков Петров Попов Смирнов".split()
)
_GREEK_SURNAME_STEMS = "Αγγελ Αντων Βασιλ Γεωργ Δημητρ Νικολ Παπαδ".split()
_ARABIC_SURNAMES = "الحداد الحلبي الخطيب الشامي العطار المصري النجار".split()
_HAN_SURNAMES = list("王李张刘陈杨黄赵吴徐孙朱胡郭郑")

# The first script is also the fallback for unlisted scripts.
SCRIPTS = (
    Script(
        "Latin",
        "bcdfghjklmnpqrstvwxz",
        "aeiouy",
        (
            "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Giulia Hannah Isabel "
            "Jane Jennifer Jessica Julia Laura Linda Maria Marie Mary Olivia Patricia Sarah Sophie "
            "Susan"
        ).split(),
        (
            "Andrew Antonio Carlos Charles Daniel David François Hans James Javier John Joseph "
            "José Juan Klaus Marco Matthew Michael Paul Peter Pierre Richard Robert Stefan Thomas "
            "William"
        ).split(),
        _LATIN_SURNAMES,
        _LATIN_SURNAMES,
    ),
    Script(
        "Cyrillic",
        "бвгджзклмнпрстфхцчш",
        "аеиоуэюя",
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
        [surname + "а" for surname in _CYRILLIC_SURNAMES],
        _CYRILLIC_SURNAMES,
    ),
    Script(
        "Greek",
        "βγδζθκλμνξπρστφχψ",
        "αεηιουω",
        "Αγγελική Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
        "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
        [stem + "οπούλου" for stem in _GREEK_SURNAME_STEMS],
        [stem + "όπουλος" for stem in _GREEK_SURNAME_STEMS],
    ),
    Script(
        "Arabic",
        "بتجحدرزسشفقكلمن",
        "اوي",
        "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
        "إبراهيم أحمد حسن حسين خالد علي عمر محمد محمود يوسف".split(),
        _ARABIC_SURNAMES,
        _ARABIC_SURNAMES,
    ),
)

# Chinese names are one word: a surname and one or two given characters. Numerals serve as letters.
HAN = Script(
    "Han",
    "一二三四五六七八九十",
    "",
    list("丽兰娜娟婷敏秀芳英雪静"),
    list("伟军刚勇强明杰洋涛磊辉鹏"),
    _HAN_SURNAMES,
    _HAN_SURNAMES,
)
HAN_TITLES = ["先生", "女士", "教授", "博士"]

# Honorifics, keyed by the gender they indicate.
TITLES = {
    "female": ["Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "Sra"],
    "male": ["Herr", "Monsieur", "Mr", "Señor", "Sr"],
    "unknown": ["Dr", "Prof"],
}

# Slavic and Greek surname suffixes, keyed by the gender they indicate.
GENDERED_SUFFIXES = {
    "female": "ова ева ина ая ου ού".split(),
    "male": "ов ев ин ий ος ός ης ας".split(),
}

# Lower-case particles that can appear inside a name.
PARTICLES = "al bin da de del den der di dos du el ibn la le ten ter van von zu".split()

# Names that are also common words, so they only match next to another part of a name.
COMMON_WORD_NAMES = (
    "April August Bill Black Brown Cook Day Frank Grace Green Hope June King Long Mark May Rose "
    "White Will Young"
).split()

# Capitalised words that can precede a name without being part of it.
LEADING_WORDS = (
    "After Also And As Ask At Author Before But By Call Captain Chief Contact Dear Director Doctor "
    "For From Hello Hi However If Judge Later Manager Mayor Meet Minister Now Officer Please "
    "President Professor Regards Senator Since So Thanks Then To Today When While With Yesterday"
).split()

# Verbs that suggest a person as the subject, in addition to those ending in "ed".
ACTION_VERBS = "began came gave led left made met said says sent spoke told took went won wrote".split()

# Capitalised words that mark a phrase as a location, organisation, other entity or heading.
NAME_STOPWORDS = (
    "All An Any Are In Is It My No Not Of On Our That The These This We What You Your "
    "Das Der Die Ein Eine El La Las Le Les Los Un Una Une "
    "Avenue Bay Cape Central City County East Fort Great Island Lake Mount New North Port River "
    "Road Saint San Santa South Square State States Street United Valley West "
    "Agency Bank Center Centre Church Club College Committee Commons Company Corp Council Court "
    "Group Hospital Hotel House Inc Institute Ltd Museum Office Party Press School Society Union "
    "Act Award Chapter Code Data Error File Guide Home Library Licence License Market Network News "
    "Page Plan Policy Price Program Project Public Report Reserved Rights Science Server Service "
    "Services Source System Systems Terms Times User Version War World "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
).split()

# Common noun and adjective suffixes that rarely occur in names.
NON_NAME_SUFFIXES = (
    "ical ics ional ity ism ment ments ness ogy sion tion tions ware".split()
)
