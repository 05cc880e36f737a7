"""Validate the checksums embedded in credentials to rule out false positives."""

import hashlib
import string
import zlib

# The alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Generator coefficients for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def crc32_suffix_holds(token: str) -> bool:
    """Check that `token` is `prefix_BODY` followed by the CRC-32 of BODY as six Base62 digits."""
    body = token[token.index("_") + 1 : -6]
    checksum = token[-6:]
    return zlib.crc32(body.encode()) == _decode_base_n(checksum, BASE62)


def base58_check_holds(key: str) -> bool:
    """Validate a Base58Check suffix: the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    leading_zeros = len(key) - len(key.lstrip(BASE58[0]))
    decoded = number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def bech32_holds(key: str) -> bool:
    """Validate a Bech32 string: a prefix, `1`, and base-32 data ending in a six-digit checksum."""
    prefix, _, data = key.lower().rpartition("1")
    high_bits = [ord(c) >> 5 for c in prefix]
    low_bits = [ord(c) & 31 for c in prefix]
    remainder = 1
    for value in [*high_bits, 0, *low_bits, *map(BECH32.index, data)]:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    number = 0
    for digit in digits:
        number = number * len(alphabet) + alphabet.index(digit)
    return number
