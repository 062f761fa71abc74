"""Synthetic training data for the secret tagger: random credentials and decoys inserted into clean text.

Real leaks are rare and must not be shared as training data. Every secret here is randomly
generated in a common credential format and grants no access.
"""

from __future__ import annotations

import base64
import random
import string
import textwrap
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_ALPHANUMERIC = string.ascii_letters + string.digits
_UPPERCASE_AND_DIGITS = string.ascii_uppercase + string.digits
_HEX_DIGITS = "0123456789abcdef"

_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key auth_token private_key "
    "client_secret db_password credentials dbPassword accessToken x-api-key"
).split()
_NON_SECRET_NAMES = (
    "name host port user path version timeout id mode url region build level".split()
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "§"',
    "{}=§",
    "{}: §",
    '"{}": "§",',
    "export {}='§'",
    "{} = §",
    "--{} §",
    'const {} = "§";',
    "{} => '§',",
    "<{0}>§</{0}>",
)
_SECRET_SENTENCE_TEMPLATES = ("the {} is §", "my {} is § for now", "use {} § to log in")
_DECOY_SENTENCE_TEMPLATES = (
    "the {} is required",
    "reset your {} today",
    "the {} is in the vault",
    "keep the {} safe.",
    "enter a {}, then press OK",
    "the {} expires in 30 days",
    "a {} of thanks",
    "the {} was wrong",
)
_PLACEHOLDERS = (
    "${{{}}}",
    "<{}>",
    "os.environ[{}]",
    "None",
    "null",
    "true",
    "********",
    "get({})",
)
_FILLER_WORDS = "we open the door and walk to a quiet station while it rains on all their houses".split()


class LabelledExample(NamedTuple):
    """A text, its file path if known, and its secret spans as [start, end) code point offsets."""

    text: str
    path: str | None
    spans: Sequence[tuple[int, int]]


def generate_secret_examples(
    clean_texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[LabelledExample]:
    """Generate prose (from ``clean_texts``), config files and key files with secrets and decoys."""
    generator = _ExampleGenerator(seed)
    for index in range(count):
        if index % 3:
            yield generator.prose(
                generator.choice(clean_texts) if clean_texts else generator.words(40)
            )
        elif index % 15:
            yield generator.settings_file()
        else:
            yield generator.key_file()


class _ExampleGenerator(random.Random):
    """Builds examples from (template, secret) snippets. A template has at most one § placeholder."""

    def prose(self, clean_text: str) -> LabelledExample:
        snippets = [(f"{word} ", "") for word in clean_text.replace("§", "").split(" ")]
        for _ in range(self.randint(0, 4)):
            template, secret = self._snippet()
            separator = self.choice([" ", " ", " ", "\n", ". ", ", "])
            snippets.insert(
                self.randint(0, len(snippets)), (template + separator, secret)
            )
        return self._joined(
            snippets, self.choice([None, None, None, "notes.txt", "README.md"])
        )

    def settings_file(self) -> LabelledExample:
        lines = (self._snippet() for _ in range(self.randint(1, 10)))
        path = self.choice(
            [None, None, ".env", "app.yaml", "settings.json", "main.py", "index.js"]
        )
        return self._joined(
            [(template + "\n", secret) for template, secret in lines], path
        )

    def key_file(self) -> LabelledExample:
        key_type = self.choice(["", "RSA ", "EC ", "OPENSSH ", "ENCRYPTED "])
        body = base64.b64encode(self.randbytes(self.randint(48, 160))).decode()
        line_ending = self.choice(["\n", "\n", "\r\n"])
        lines = [
            (f"-----BEGIN {key_type}PRIVATE KEY-----", ""),
            *(("§", line) for line in textwrap.wrap(body, self.choice([64, 70]))),
            (f"-----END {key_type}PRIVATE KEY-----", ""),
        ]
        if self.random() < 0.5:
            lines = [self._snippet(), *lines, self._snippet()]
        path = self.choice(
            [None, None, "server.pem", "notes.txt", "app.yaml", "main.py"]
        )
        return self._joined(
            [(template + line_ending, secret) for template, secret in lines], path
        )

    def words(self, count: int) -> str:
        return " ".join(self.choices(_FILLER_WORDS, k=count))

    @staticmethod
    def _joined(snippets: list[tuple[str, str]], path: str | None) -> LabelledExample:
        text, spans = "", []
        for template, secret in snippets:
            if secret:
                start = len(text) + template.index("§")
                spans.append((start, start + len(secret)))
            text += template.replace("§", secret)
        return LabelledExample(text, path, spans)

    def _snippet(self) -> tuple[str, str]:
        name = self.choice([str, str, str.upper])(self.choice(_SECRET_NAMES))
        assignment = self.choice(_ASSIGNMENT_TEMPLATES)
        non_secret_assignment = assignment.format(self.choice(_NON_SECRET_NAMES))
        placeholder = self.choice(_PLACEHOLDERS).format(name.upper())
        scheme = self.choice(["postgres", "mysql", "https", "redis", "amqp"])
        options = [
            (assignment.format(name), self._password()),
            (assignment.format(name), self._key()),
            (
                self.choice([assignment.format(name), non_secret_assignment, "§", "§"]),
                self._branded(),
            ),
            (
                self.choice(_SECRET_SENTENCE_TEMPLATES).format(name),
                self.choice([self._password, self._key])(),
            ),
            ("Authorization: Bearer §", self.choice([self._branded, self._key])()),
            (
                f"{scheme}://{self.words(1)}:§@{self._host()}/{self.words(1)}",
                self._password(),
            ),
            (self.choice(_DECOY_SENTENCE_TEMPLATES).format(name), ""),
            (assignment.format(name).replace("§", placeholder), ""),
            (non_secret_assignment.replace("§", self._decoy()), ""),
            (self._decoy(), ""),
        ]
        return self.choices(options, [2, 2, 4, 2, 1, 1, 2, 1, 3, 6])[0]

    def _password(self) -> str:
        word = self.choice([str, str.title])(self.words(2).replace(" ", ""))
        digits = self._drawn(string.digits, 1, 4)
        random_chars = self._drawn(_ALPHANUMERIC, 8, 16)
        with_symbol = f"{word}{self.choice('-_!#$+')}{random_chars[:4]}{digits}"
        return self.choice([word + digits, random_chars, with_symbol])

    def _key(self) -> str:
        return self.choice(
            [
                self._drawn(_HEX_DIGITS, 32, 64),
                self._drawn(_HEX_DIGITS.upper(), 32, 40),
                self._drawn(_ALPHANUMERIC, 20, 48),
                self._drawn(_ALPHANUMERIC + "+/", 30, 60)
                + self.choice(["", "=", "=="]),
                self._uuid(),
            ]
        )

    def _branded(self) -> str:
        body = self._drawn(_ALPHANUMERIC, 24, 48)
        numeric_id = self._drawn(string.digits, 10, 13)
        jwt_segments = (self._drawn(_ALPHANUMERIC, 17, 60) for _ in range(2))
        return self.choice(
            [
                self.choice(["AKIA", "ASIA"])
                + self._drawn(_UPPERCASE_AND_DIGITS, 16, 16),
                self.choice(
                    ["ghp_", "gho_", "hf_", "npm_", "glpat-", "sk-", "sk_live_"]
                )
                + body,
                f"xox{self.choice('bp')}-{numeric_id}-{body}",
                "AIza" + self._drawn(_ALPHANUMERIC + "-_", 35, 35),
                "eyJ{}.eyJ{}.{}".format(*jwt_segments, body),
                body,
            ]
        )

    def _decoy(self) -> str:
        def digits(count: int) -> str:
            return self._drawn(string.digits, count, count)

        first_word, *other_words = self.words(self.randint(2, 6)).split()
        return self.choice(
            [
                f"{first_word}.{digits(2)}@{self._host()}",
                f"https://{self._host()}:{digits(4)}/{'/'.join(other_words)}?page={digits(2)}",
                ".".join(str(self.randrange(256)) for _ in range(4)),
                f"+1 ({digits(3)}) 555-{digits(4)}",
                digits(self.choice([1, 4, 9, 16])),
                f"20{digits(2)}-0{digits(1)}-1{digits(1)}T10:{digits(2)}:00Z",
                f"v{digits(1)}.{digits(2)}.{digits(1)}-rc{digits(1)}",
                first_word
                + "".join(map(str.title, other_words))
                + self.choice(["", "()", "2", "V2"]),
                self.choice([str, str.upper])("_".join([first_word, *other_words])),
                f"{first_word.upper()}-{digits(4)}",
                first_word + digits(self.randint(1, 3)),
                "#" + self._drawn(_HEX_DIGITS, 6, 8),
                self._uuid(),
                first_word,
            ]
        )

    def _host(self) -> str:
        return f"{self.words(1)}{self.choice(['', '1', '7'])}.example.{self.choice(['com', 'org'])}"

    def _uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128)))

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
