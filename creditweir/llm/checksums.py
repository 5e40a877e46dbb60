"""SQL expressions that validate the check digits of account and identity numbers."""


def passes_luhn(digits: str) -> str:
    """Validate a card's Luhn checksum: double every second digit from the right and sum digits."""
    term = "if(place % 2 = 1, digit * 2 % 10 + digit div 5, digit)"
    return f"{_sum_over_digits(f'reverse({digits})', term)} % 10 = 0"


def passes_mod_97(iban: str) -> str:
    """Validate an IBAN checksum (ISO 7064). Expects uppercase letters and digits, no spaces."""
    rotated = _to_digit_values(f"concat(substr({iban}, 5), left({iban}, 4))")
    return f"aggregate({rotated}, 0, (rest, n) -> (rest * if(n > 9, 100, 10) + n) % 97) = 1"


def passes_mod_11(digits: str) -> str:
    """Validate both check digits of an 11-digit Brazilian taxpayer number (CPF)."""

    def check_digit_matches(length: int) -> str:
        total = _sum_over_digits(
            f"left({digits}, {length})", f"digit * ({length + 1} - place)"
        )
        return f"string({total} * 10 % 11 % 10) = substr({digits}, {length + 1}, 1)"

    return rf"{check_digit_matches(9)} AND {check_digit_matches(10)} AND {digits} NOT RLIKE r'^(.)\1*$'"


def _to_digit_values(text: str) -> str:
    """Convert each character to its base-36 value: 0 to 9 for digits, 10 to 35 for letters."""
    return f"transform(split({text}, ''), symbol -> int(conv(symbol, 36, 10)))"


def _sum_over_digits(digits: str, term: str) -> str:
    """Sum ``term`` over each ``digit`` and its zero-based index, ``place``."""
    return f"aggregate(transform({_to_digit_values(digits)}, (digit, place) -> {term}), 0L, (a, b) -> a + b)"
