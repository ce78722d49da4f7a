"""Labelled examples for secret scanning. All are synthetic: random characters in publicly documented formats."""

import string
from collections.abc import Iterator
from random import Random

ORDINARY_KIND = "ordinary"

_BASE62 = string.ascii_letters + string.digits
_URL_SAFE = _BASE62 + "-_"
_HEX = "0123456789abcdef"
# Credential formats. Each part is either a literal or an (alphabet, min length, max length) tuple.
_CREDENTIAL_TEMPLATES = {
    "aws_temporary_key": ("ASIA", (string.ascii_uppercase + "234567", 16, 16)),
    "github_token": ("ghp_", (_BASE62, 36, 36)),
    "gitlab_token": ("glpat-", (_URL_SAFE, 20, 20)),
    "google_key": ("AIza", (_URL_SAFE, 35, 35)),
    "slack_token": (
        "xoxb-",
        (string.digits, 10, 13),
        "-",
        (string.digits, 10, 13),
        "-",
        (_BASE62, 24, 24),
    ),
    "stripe_key": ("sk_live_", (_BASE62, 24, 99)),
    "web_token": (
        "eyJ",
        (_URL_SAFE, 17, 60),
        ".eyJ",
        (_URL_SAFE, 20, 400),
        ".",
        (_URL_SAFE, 43, 86),
    ),
    "random_key": ((_BASE62, 24, 64),),
    "base64_key": ((_BASE62 + "+/", 40, 88),),
    "upper_hex": ((_HEX.upper(), 32, 64),),
}
# Negative examples: formats of random-looking non-secrets, and words for ordinary identifiers, paths and addresses.
_NON_SECRET_TEMPLATES = (
    (
        (_HEX, 8, 8),
        "-",
        (_HEX, 4, 4),
        "-",
        (_HEX, 4, 4),
        "-",
        (_HEX, 4, 4),
        "-",
        (_HEX, 12, 12),
    ),
    ((string.digits, 16, 24),),
)
_WORDS = (
    "account application backup build config context data default example factory file handler image index "
    "international java json key list manager network object page query request service size state test "
    "update user value version window work XML HTTP ID 2024 10 v2 utf8 sha256 x86"
).split()


def generate_example_credentials(
    n_per_kind: int = 300, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (``kind``, ``value``) pairs. Values of kind ``ordinary`` are not secrets."""
    rng = Random(seed)

    def fill_template(template: tuple) -> str:
        parts = (
            (
                p
                if isinstance(p, str)
                else "".join(rng.choices(p[0], k=rng.randint(*p[1:])))
            )
            for p in template
        )
        return "".join(parts)

    for kind, template in _CREDENTIAL_TEMPLATES.items():
        yield from ((kind, fill_template(template)) for _ in range(n_per_kind))
    for _ in range(n_per_kind):
        yield ORDINARY_KIND, fill_template(rng.choice(_NON_SECRET_TEMPLATES))
        for case_fn in (str.lower, str.capitalize, rng.choice([str.upper, str])):
            words = map(case_fn, rng.choices(_WORDS, k=rng.randint(3, 7)))
            yield ORDINARY_KIND, rng.choice(["", "", "_", "-", "/", "."]).join(words)
