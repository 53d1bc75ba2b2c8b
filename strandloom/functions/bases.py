"""Expressions on base sequences."""


def reverse_complement(seq: str = "seq") -> str:
    """The other strand of ``seq``; characters other than upper-case A, C, G and T only change place."""
    return f"reverse(translate({seq}, 'ACGT', 'TGCA'))"


def orient_to_strand(
    is_reverse: str, seq: str = "seq", qual: str = "qual"
) -> dict[str, str]:
    """``seq`` and ``qual`` turned to the other strand where ``is_reverse`` holds."""
    return {
        "seq": f"IF({is_reverse}, {reverse_complement(seq)}, {seq})",
        "qual": f"IF({is_reverse}, reverse({qual}), {qual})",
    }
