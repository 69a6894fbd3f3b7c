"""Checksum and range validators that filter out false positives when detecting identifiers."""

import ipaddress
import re


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in `text` as integers."""
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card_number(text: str) -> bool:
    """Check that `text` has 12 to 19 digits and passes the Luhn check."""
    digits = extract_digits(text)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """Check that `text` has 15 to 34 alphanumeric characters and passes the IBAN mod-97 check."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Validate the mod-10 checksum of a nine-digit US bank routing number (weights 3, 7, 1)."""
    return (
        sum(
            digit * weight
            for digit, weight in zip(extract_digits(text), (3, 7, 1) * 3, strict=True)
        )
        % 10
        == 0
    )


def is_nhs_number(text: str) -> bool:
    """Validate the mod-11 checksum of a ten-digit UK NHS number (weights 10 to 1)."""
    return (
        sum(
            digit * weight
            for digit, weight in zip(
                extract_digits(text), range(10, 0, -1), strict=True
            )
        )
        % 11
        == 0
    )


def is_social_security_number(text: str) -> bool:
    """Check that the area, group and serial number of a US SSN are in valid ranges."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(text: str) -> bool:
    """Check that `text` has 9 to 15 digits, a plausible length for an international phone number."""
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4_address(text: str) -> bool:
    """Check that no octet exceeds 255. Leading zeros are allowed."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6_address(text: str) -> bool:
    """Check for a valid IPv6 address, requiring at least three groups to exclude source code such as `a::b`."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3
