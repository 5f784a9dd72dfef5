"""Synthetic training data for the secret tagger: credentials, hard negatives and code.

Every value is randomly generated; none is real.
"""

from __future__ import annotations

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# Key names and contexts for credentials; {} is the placeholder for the credential.
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "client_secret",
    "token",
    "auth_token",
    "api_key",
    "access_key",
    "private_key",
    "key",
    "credential",
    "auth",
    "session",
)
ASSIGNMENT_TEMPLATES = (
    "{name}={}",
    "{name}: {}",
    '{name} = "{}"',
    '"{name}": "{}",',
    "{name} is {}",
)
SECRET_CONTEXTS = (
    "Authorization: Bearer {}",
    "Basic {}",
    "--password {}",
    "db://user:{}@host/db",
)

# Token prefixes of widely used services.
TOKEN_PREFIXES = ("ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza", "npm_", "hf_")

# Hard negatives: unusual but benign text. Each # is a random digit and each ~ a random word.
BENIGN_TEMPLATES = (
    "~.##@mail#.example.com",
    "https://www.~.example.org/~/####?page=##",
    "###.###.##.#",
    "+# (###) ###-####",
    "###-##-####",
    "####-####-####-####",
    "####-##-##T##:##:##Z",
    "v#.##.#",
    "/usr/~/~_~/~#.py",
    "~_~_~ = ##",
    "~-~-~-####",
    'name = "~"',
    "~: ~",
    "the password is ~ ~",
    "a secret ~",
    "token ~",
    "key: ~",
    "password = None",
    "~~~~",
    "#########",
    "~##",
)

# Grammar for benign source code and configuration. <symbol> expands to one of its productions.
CODE_GRAMMAR = {
    "line": (
        "<place> = <value>",
        "<name>=<value>",
        "<name>: <value>",
        '"<name>": <value>,',
        "<place> <operator>= <value>;",
        "if <value> <operator> <value>:",
        "return <value>",
        "def <name>(<name>, <name>=<atom>):",
        "class <name>(<place>):",
        "<place>(<value>)",
        "from <place> import <name>",
        "for <name> in <value>:",
        "export <name>=<atom>",
        "[<name>]",
        "const <name> = <value>;",
        "while (<value>) {",
        "# <word> <word> <name> <word>.",
        "<name>",
        "--<word>-<word> <atom>",
        "<ruler>",
        ">>> <value>",
        '<<name> <word>="<atom>"/>',
        "})",
    ),
    "value": (
        "<atom>",
        "<atom>",
        "<place>",
        "<place>",
        "<place>(<value>)",
        "<place>[<atom>]",
        "<place>(<atom>, <name>=<atom>)",
        "<place>()",
        "<atom> <operator> <value>",
        "[<atom>, <atom>]",
        "(<atom>, <atom>)",
        "{<atom>: <atom>}",
        "not <place>",
    ),
    "atom": (
        "<name>",
        "<name>",
        "<number>",
        "'<name>'",
        '"<name>"',
        '"<word> <word> %s"',
        "None",
        "true",
        '"/<word>/<name>/<word>.<word>"',
        "${<name>}",
        "'<word>-<word>'",
        "b'\\x<number>'",
    ),
    "place": (
        "<name>",
        "<name>",
        "self.<name>",
        "<name>.<name>",
        "<word>.<word>.<name>",
    ),
    "operator": "== != <= >= < > + - * / // % & | ** << >> -> => === && and or is in".split(),
    "ruler": (
        "# " + "-" * 40,
        "=" * 30,
        "#" * 60,
        "/* ---- */",
        "+------+------+",
        "...",
        "___",
    ),
    "word": (
        "get set add read write open close parse load init check make find is has to from with max "
        "min default current next file path name type value index size count offset length buffer "
        "data item list node error message result state config option handler request response "
        "user host port timeout encoding context attribute exception connection transport x i n "
        "key token secret password auth session utf8 sha256 base64 int32 ipv6 x509 http2 id url"
    ).split(),
}

_PLACEHOLDER_PATTERN = re.compile("<([a-z]+)>")
_ALPHANUMERIC = ascii_letters + digits


def generate_secret(rng: Random) -> tuple[str, str, str]:
    """Generate a synthetic credential in context, as ``(before, credential, after)``."""

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    standalone = (
        rng.choice(TOKEN_PREFIXES) + random_string(_ALPHANUMERIC, 20, 48),
        "eyJ" + ".".join(random_string(_ALPHANUMERIC + "-_", 20, 60) for _ in range(3)),
        random_string(_ALPHANUMERIC + "+/", 32, 64) + "=" * rng.randint(0, 2),
        random_string(_ALPHANUMERIC, 24, 48),
    )
    context_dependent = (
        random_string(_ALPHANUMERIC, 8, 20) + random_string(digits, 1, 2),
        random_string(ascii_uppercase + digits, 16, 32),
        random_string(ascii_lowercase + digits, 16, 40),
    )
    if rng.random() < 0.3:
        return "", rng.choice(standalone), ""
    name = rng.choice((str.lower, str.upper))(rng.choice(SECRET_NAMES))
    context = rng.choice(2 * ASSIGNMENT_TEMPLATES + SECRET_CONTEXTS).replace(
        "{name}", name
    )
    before, _, after = context.partition("{}")
    return before, rng.choice(standalone + context_dependent), after


def generate_benign_text(rng: Random, words: list[str]) -> str:
    """Generate a benign address, number, identifier or phrase from the given words."""
    case = rng.choice((str.lower, str.lower, str.upper, str.capitalize))
    fillers = {"#": lambda: rng.choice(digits), "~": lambda: case(rng.choice(words))}
    return "".join(
        fillers[char]() if char in fillers else char
        for char in rng.choice(BENIGN_TEMPLATES)
    )


def generate_code(rng: Random, symbol: str = "line") -> str:
    """Expand a grammar symbol into benign code or configuration, by default a full line."""
    if symbol == "number":
        number = rng.randrange(10 ** rng.choice((1, 2, 3, 5, 10)))
        return rng.choice(("{}", "{}", "-{}", "0x{:X}", "0x{:08x}", "0.{}")).format(
            number
        )
    if symbol == "name":
        words = rng.choices(CODE_GRAMMAR["word"], k=rng.choice((1, 1, 2, 2, 3, 4, 5)))
        snake = "_".join(words)
        pascal = "".join(map(str.capitalize, words))
        camel, acronym = (
            case(words[0]) + pascal[len(words[0]) :] for case in (str, str.upper)
        )
        styles = (
            snake,
            snake,
            snake.upper(),
            f"_{snake}",
            f"__{snake}__",
            f"_{snake.upper()}",
        )
        return rng.choice(
            (*styles, pascal, f"_{pascal}", camel, acronym, snake.title())
        )
    production = rng.choice(CODE_GRAMMAR[symbol])
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: generate_code(rng, match[1]), production
    )
