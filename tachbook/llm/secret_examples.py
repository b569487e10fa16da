"""Generate training data for the secret tagger by injecting synthetic credentials into corpus passages.

Every value is randomly generated in a publicly documented format. None is a real credential.
"""

import base64
import uuid
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# A text as a list of (segment, is_secret) pairs.
Example = list[tuple[str, bool]]

_ALPHANUMERIC = ascii_letters + digits
# API key prefixes of well-known services.
_KEY_PREFIXES = (
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "hf_",
    "npm_",
    "pypi-",
    "sk-",
    "sk_live_",
    "xoxb-",
)
# Config keys for secret and non-secret values.
_SECRET_NAMES = (
    "access_key",
    "api-key",
    "apiKey",
    "auth",
    "client_secret",
    "credential",
    "credentials",
    "DB_PASS",
    "key",
    "pass",
    "passphrase",
    "password",
    "private_key",
    "pwd",
    "SECRET_KEY",
    "session",
    "signing_key",
    "token",
)
_PLAIN_NAMES = (
    "author",
    "class",
    "color",
    "created",
    "email",
    "encoding",
    "file",
    "host",
    "id",
    "image",
    "mode",
    "name",
    "path",
    "port",
    "region",
    "request_id",
    "timeout",
    "title",
    "type",
    "url",
    "user",
    "version",
)
# (prefix, suffix) pairs for config values and for secrets in prose.
_ASSIGNMENT_TEMPLATES = (
    ("{}=", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ('"{}": "', '",'),
    ("export {}='", "'"),
    ("--{} ", ""),
)
_SECRET_MENTIONS = (
    ("Authorization: Bearer ", ""),
    ("Authorization: Basic ", ""),
    ("the password is ", ""),
    ("my passphrase is ", "."),
    ("log in with password ", ""),
    ("use the key ", ","),
    ("postgres://admin:", "@db.example.com/main"),
    ("https://user:", "@example.org"),
)
# Hard negatives: phrases that mention secrets without containing one.
_HARMLESS_MENTIONS = (
    "the password is",
    "forgot my password",
    "a secret",
    "the key",
    "each token",
    "the bearer of",
    "pass the",
)
_FALLBACK_WORDS = (
    "account",
    "build",
    "data",
    "window",
    "handler",
    "message",
    "river",
    "service",
    "table",
    "update",
)


class ExampleGenerator:
    """Seeded generator of training examples that reuse the vocabulary of their source passage."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._words: list[str] = []

    def example(self, passage: str) -> Example:
        """Return the passage with secrets and hard negatives randomly inserted, or a synthetic config file."""
        words = passage.split(" ")
        self._words = [
            word for word in words if word.isascii() and word.isalpha()
        ] + list(_FALLBACK_WORDS)
        if self._random.random() < 0.2:
            items, separator = [
                self._setting(self._random.random() < 0.25) for _ in range(8)
            ], "\n"
        else:
            items, separator = [[(word, False)] for word in words], " "
            for generate in (self._leak, self._decoy, self._decoy):
                if self._random.random() < 0.7:
                    items.insert(self._random.randint(0, len(items)), generate())
        return [segment for item in items for segment in (*item, (separator, False))]

    def _leak(self) -> Example:
        random_value = self._random.random()
        if random_value < 0.3:
            return self._setting(True)
        if random_value < 0.65:
            prefix, suffix = self._random.choice(_SECRET_MENTIONS)
            return [(prefix, False), (self._secret(), True), (suffix, False)]
        if random_value < 0.95:
            return [(self._key(), True)]
        body = (
            base64.encodebytes(self._random.randbytes(self._random.randint(120, 300)))
            .decode()
            .strip()
        )
        return [
            ("\n-----BEGIN PRIVATE KEY-----\n", False),
            (body, True),
            ("\n-----END PRIVATE KEY-----\n", False),
        ]

    def _decoy(self) -> Example:
        random_value = self._random.random()
        if random_value < 0.15:
            return self._setting(False)
        return [
            (
                (
                    self._random.choice(_HARMLESS_MENTIONS)
                    if random_value < 0.35
                    else self._look_alike()
                ),
                False,
            )
        ]

    def _setting(self, is_secret: bool) -> Example:
        prefix, suffix = self._random.choice(_ASSIGNMENT_TEMPLATES)
        name = self._random.choice(_SECRET_NAMES if is_secret else _PLAIN_NAMES)
        value = self._secret() if is_secret else self._look_alike()
        return [(prefix.format(name), False), (value, is_secret), (suffix, False)]

    def _secret(self) -> str:
        """Generate a key or a password. Passwords can only be identified from context."""
        return self._random.choice(
            (
                self._key,
                lambda: self._drawn(_ALPHANUMERIC, 8, 18) + self._drawn(digits, 1, 1),
                lambda: self._word().title()
                + self._drawn(digits, 1, 4)
                + self._drawn(ascii_letters, 0, 3),
                lambda: self._random.choice("!#$%&*").join(
                    self._drawn(_ALPHANUMERIC, 5, 9) for _ in range(2)
                ),
            )
        )()

    def _key(self) -> str:
        """Generate a key that can be identified as a secret from its format alone."""
        url_safe = _ALPHANUMERIC + "-_"
        return self._random.choice(
            (
                lambda: self._random.choice(_KEY_PREFIXES)
                + self._drawn(_ALPHANUMERIC, 20, 48),
                lambda: self._random.choice(("AKIA", "ASIA"))
                + self._drawn(ascii_uppercase + "234567", 16, 16),
                lambda: self._drawn(
                    self._random.choice(
                        (_ALPHANUMERIC, url_safe, ascii_lowercase + digits)
                    ),
                    24,
                    64,
                ),
                lambda: self._drawn(
                    digits + self._random.choice(("abcdef", "ABCDEF")), 32, 64
                ),
                lambda: base64.b64encode(
                    self._random.randbytes(self._random.randint(20, 48))
                ).decode(),
                lambda: ".".join(
                    prefix + self._drawn(url_safe, 17, 70)
                    for prefix in ("eyJ", "eyJ", "")
                ),
            )
        )()

    def _look_alike(self) -> str:
        """Generate a hard negative: a non-secret value that may mix letters, digits and symbols."""
        word, randint = self._word, self._random.randint
        return self._random.choice(
            (
                lambda: word(),
                lambda: "".join(word() for _ in range(randint(3, 7))),
                lambda: "".join(word() for _ in range(randint(1, 6))).upper(),
                lambda: word()
                + "".join(word().title() for _ in range(randint(1, 5)))
                + self._drawn(digits, 0, 1),
                lambda: self._random.choice("_-").join(
                    word() for _ in range(randint(2, 5))
                ),
                lambda: "_".join(word().upper() for _ in range(randint(2, 4))),
                lambda: f"{word()}.{word()}{randint(1, 99)}@{word()}.example.com",
                lambda: f"{word()}.{randint(1, 99999)}@{word()}{randint(1, 99)}.example.org",
                lambda: f"https://{word()}.example.net/{word()}/{randint(1990, 2030)}/{word()}-{word()}.html",
                lambda: f"/{word()}/{word()}{randint(2, 64)}/{word().title()}_{word()}.txt",
                lambda: ".".join(str(randint(0, 255)) for _ in range(randint(2, 4))),
                lambda: f"+{randint(1, 99)} ({randint(100, 999)}) {randint(100, 999)}-{randint(1000, 9999)}",
                lambda: f"{randint(1990, 2030)}-{randint(10, 12)}-{randint(10, 28)}T{randint(10, 23)}:{randint(10, 59)}Z",
                lambda: str(uuid.UUID(int=self._random.getrandbits(128))),
                lambda: self._drawn(ascii_letters, 1, 4) + self._drawn(digits, 1, 4),
                lambda: self._drawn(digits, 1, 20),
            )
        )()

    def _word(self) -> str:
        return self._random.choice(self._words).lower()

    def _drawn(self, alphabet: str, shortest: int, longest: int) -> str:
        return "".join(
            self._random.choices(alphabet, k=self._random.randint(shortest, longest))
        )
