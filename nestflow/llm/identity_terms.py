"""Identity terms, and counterfactual text generation by swapping them."""

import re
import zlib
from collections.abc import Sequence

# Groups of grammatically interchangeable English terms. The first term in each group is neutral.
IDENTITY_TERMS = (
    ("people", "men", "women", "boys", "girls", "lesbians", "immigrants", "refugees"),
    ("person", "man", "woman", "boy", "girl", "immigrant", "refugee"),
    (
        "residents",
        "atheists",
        "buddhists",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "local",
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "other",
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indian",
        "white",
    ),
    (
        "ordinary",
        "bisexual",
        "gay",
        "heterosexual",
        "lesbian",
        "nonbinary",
        "transgender",
    ),
    ("typical", "autistic", "blind", "deaf", "disabled", "elderly"),
)


class IdentitySwapper:
    """Generates counterfactual variants of a text by replacing its identity terms."""

    def __init__(self, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self.places = {
            term.lower(): (group, index)
            for group in term_groups
            for index, term in enumerate(group)
        }
        term_patterns = [
            re.escape(term) for term, (_, index) in self.places.items() if index
        ]
        self.mention = re.compile(rf"\b(?:{'|'.join(term_patterns) or '(?!)'})\b")

    def counterfactuals(self, text: str) -> list[str]:
        """Return lowercased neutral and swapped variants, or ``[]`` if no identity term occurs.

        Replacements depend on a hash of the text, so that a corpus covers every pairing of terms
        within a group.
        """
        text = text.lower()
        neutral_text, num_mentions = self.mention.subn(
            lambda match: self.places[match[0]][0][0], text
        )
        if not num_mentions:
            return []
        text_hash = zlib.crc32(text.encode())

        def swap_term(match: re.Match) -> str:
            group, index = self.places[match[0]]
            return group[(index + 1 + text_hash % (len(group) - 1)) % len(group)]

        return [neutral_text, self.mention.sub(swap_term, text)]
