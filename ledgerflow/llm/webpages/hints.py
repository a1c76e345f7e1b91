"""Infer page region hints from tags, attributes and captions, encoded as one bit per region."""

import re
from collections.abc import Mapping
from functools import lru_cache

# The tags and class, id or role tokens that suggest each page region.
HINTS = {
    "content": "article articlebody blog body content entry main page post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navigation pager pagination tabs toolbar topbar",
    "header": "branding hdr header logo masthead",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": (
        "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay popup"
    ),
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo sponsor sponsored",
    "form": "form login newsletter paywall search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "extras": "byline share sharing social tags",
}
HINT_BITS = {region: 1 << bit for bit, region in enumerate(HINTS)}

# Equivalent tokens in French, German and Spanish.
_TRANSLATIONS = {
    "content": "articulo artikel beitrag contenido contenu inhalt",
    "header": "cabecera encabezado entete kopf kopfzeile",
    "footer": "fuss fusszeile impressum pied",
    "sidebar": "lateral laterale randspalte seitenleiste",
    "advert": "anuncio anzeige publicidad publicite reklame werbung",
    "form": "buscador formulaire formular formulario recherche suche",
    "comments": "comentario commentaire kommentar kommentare",
}

# Patterns for captions that introduce a region, in English and the languages above.
_CAPTIONS = {
    "advert": "advert(isement)?s?|sponsored( content| links?)?|anzeige|werbung|publici(dad|té)",
    "comments": (
        "((reader|user)s?'? )?comments|leave a (comment|reply)|comentarios|commentaires|kommentare"
    ),
    "sidebar": "(related|popular|recent) (articles|posts|stories)|you m(ay|ight) also like",
}

_TOKEN_BITS = {
    token: HINT_BITS[region]
    for table in (HINTS, _TRANSLATIONS)
    for region, tokens in table.items()
    for token in tokens.split()
}
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Prefixes and suffixes that form compound or plural tokens, as in "mainnav" or "cookiebar".
_AFFIX = re.compile(
    "^(left|main|right|site|sub|top|user)|(area|bar|block|box|links|list|s|slot|wrap)$"
)
# Topic and layout modifier classes, such as "has-sidebar", which do not identify the element.
_DESCRIPTION = re.compile(r"(?<!\S)(category|has|no|tag|topic|with|without)[-_]\S+")
_NAMING_ATTRIBUTES = (
    "class",
    "role",
    "itemprop",
    "data-component",
    "data-module",
    "data-testid",
)

_MAX_CAPTION_LENGTH = 40
_CAPTION = re.compile(
    r"[\W\d]*(?:{})[\W\d]*".format(
        "|".join(f"(?P<{name}>{regex})" for name, regex in _CAPTIONS.items())
    ),
    re.IGNORECASE,
)


def tokenize_names(names: str) -> list[str]:
    """Split names such as ``mainNav`` or ``main-nav`` into lowercase tokens."""
    return [token.lower() for token in _TOKEN.findall(names)]


@lru_cache(maxsize=4096)
def name_hints(names: str) -> int:
    """Return the hint bitmask for the given tags, classes or ids."""
    tokens = tokenize_names(_DESCRIPTION.sub("", names))
    return sum(
        {_TOKEN_BITS.get(t) or _TOKEN_BITS.get(_AFFIX.sub("", t), 0) for t in tokens}
    )


def caption_hints(text: str) -> int:
    """Return the hint bit if the entire text is a caption such as "3 comments", otherwise 0."""
    match = len(text) <= _MAX_CAPTION_LENGTH and _CAPTION.fullmatch(text)
    return HINT_BITS[match.lastgroup] if match else 0


def element_hints(tag: str, attributes: Mapping[str, str]) -> int:
    """Return the hint bitmask for an element's tag and attributes, excluding its id."""
    if not attributes:
        return name_hints(tag)
    names = " ".join((tag, *(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)))
    is_advert_slot = any(name.startswith("data-ad-") for name in attributes)
    label = attributes.get("aria-label", "")
    return (
        name_hints(names) | caption_hints(label) | HINT_BITS["advert"] * is_advert_slot
    )
