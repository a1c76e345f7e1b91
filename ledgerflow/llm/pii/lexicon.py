"""Lowercase gazetteers and context cue words used by the labeling functions."""


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, French, German and Spanish text.
GIVEN_NAMES = _words("""
    ahmed alejandro alexander alice amanda ana andreas andrew anna anthony antonio barbara bob
    brian camille carlos carmen charles charlotte christopher claire daniel david elena elizabeth
    emily emma fatima francisco françois george hannah hans helen isabel isabelle jacques james
    jane javier jean jennifer jessica john josé joseph juan julia jürgen karen kevin klaus laura
    linda lisa lucas luis manuel margaret maria maría marie mark mary matthew michael michel
    miguel mohammed monika nancy nathalie nicolas olivia pablo patricia paul pedro peter philippe
    pierre priya richard robert sabine sandra sarah sophie stefan steven susan thomas ursula wei
    william wolfgang
""")
SURNAMES = _words("""
    adams ali allen anderson baker bauer becker bernard brown campbell chen clark davis díaz doe
    dubois dupont durand evans fernández fischer garcia garcía gómez gonzalez gonzález harris
    hernandez hernández hoffmann jackson johnson jones khan kim kumar laurent lee lefebvre leroy
    lewis lopez lópez martin martinez martínez meyer miller moore moreau müller nguyen patel pérez
    roberts robinson rodriguez rodríguez sánchez schmidt schneider schulz singh smith taylor
    thompson wagner walker wang weber williams wilson wright zhang
""")

STREET_TYPES = _words("""
    ave avenue blvd boulevard court drive lane place rd road square st street way
""")
TOP_LEVEL_DOMAINS = _words("""
    at au be ca ch co com de edu es eu fr gov info io it mx net nl org uk us
""")
IBAN_COUNTRIES = _words("at be ch de dk es fi fr gb ie it lu nl no pl pt se")

# Card number prefixes of the major networks and API key prefixes of well-known services.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
KEY_PREFIXES = ("aiza", "akia", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

# Context words that typically precede each kind of PII.
CUES = {
    "email": _words("contact correo courriel email mail mailto reach write"),
    "ip": _words("address client host ip login server"),
    "card": _words(
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
    ),
    "phone": _words(
        "call cell contact fax mobile phone tel telefon telephone teléfono téléphone"
    ),
    "ssn": _words("security social ssn taxpayer"),
    "iban": _words("account bank compte cuenta iban konto transfer"),
    "secret": _words("api apikey auth bearer key passwd password secret token"),
    "birth_date": _words("birth birthday born dob geboren nacida nacido naissance"),
    "address": _words("address deliver live lives resides ship"),
    "name": _words(
        "dear dr frau herr madame monsieur mr mrs ms name prof señor señora sincerely"
    ),
}

# Context words that typically precede a non-personal identifier or name.
IMPERSONAL_CUES = _words("""
    build checksum commit hash invoice isbn md5 order release revision section serial sha sha1
    sha256 sku tracking version
""")
