"""Plain-Python versions of text rules, for comparison."""

import re


def lower_words(text):
    """Words between ASCII white space, with A-Z in lower case."""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
