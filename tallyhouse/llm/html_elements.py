"""Classifies HTML elements as main content, hidden or boilerplate by their tag and attributes."""

import re
from dataclasses import dataclass

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adsense advert advertisement advertising adverts alert aside banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice pager pagination paywall popup promo
    promotion recommended related replies reply respond responses search share sharing sidebar
    signup social sponsor sponsored sponsors subscribe toolbar topbar trending widget
    widgets""".split()
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes that describe a feature or topic rather than a role, e.g. "has-sidebar" or "tag-social".
_QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|topic)-\S*|\b(?:has|no|with|without)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``parent`` is an index into the page's element list, where the root is 0.

    ``names`` holds the words from its class, id and role, and from a custom tag like ``site-nav``.
    """

    tag: str
    parent: int
    names: frozenset[str] = frozenset()
    hidden: bool = False
    is_main: bool = False

    @classmethod
    def parse(cls, tag: str, attributes: str, parent: int) -> "Element":
        """Build an element from a start tag's name and raw attribute string."""
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        labels = [values.get(key, "") for key in ("class", "id", "role")] + [tag] * (
            "-" in tag
        )
        words = _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", " ".join(labels)))
        is_hidden = "hidden" in values or bool(
            _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        )
        is_main = "main" in (tag, values.get("role"))
        return cls(tag, parent, frozenset(map(str.lower, words)), is_hidden, is_main)

    @property
    def signs(self) -> frozenset[str]:
        """The boilerplate indicators found in this element's tag and names."""
        return (self.names & _BOILERPLATE_WORDS) | (_BOILERPLATE_TAGS & {self.tag})
