"""Declare options shared by the Python API and the CLI."""

from dataclasses import field
from typing import Any


def option(description: str, default: object = None) -> Any:
    """Create a dataclass field exposed as a CLI option, with ``description`` as its help text."""
    return field(default=default, metadata={"help": description})
