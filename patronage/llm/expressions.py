"""Spark SQL expression builders shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

# A word is a maximal run of characters outside this regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def ascii_lower(text_expr: str) -> str:
    """Build an expression that lowercases A to Z in ``text_expr`` and leaves other characters unchanged."""
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def extract_words(text_expr: str) -> str:
    """Build an expression that splits ``text_expr`` into an array of words. Null text yields an empty array."""
    return rf"array_remove(split(regexp_replace(nvl({text_expr}, ''), r'[\x09-\x0D]', ' '), ' '), '')"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in named bindings, each evaluated once per row and visible to later bindings.

    A column alias is not enough: the optimiser may inline it into a lambda, where it is evaluated per element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
