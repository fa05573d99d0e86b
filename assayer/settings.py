"""Parse raw values from a settings file into the typed config objects used by pipeline steps."""

import inspect
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass
from types import NoneType, UnionType
from typing import Any, Literal, Union, get_args, get_origin, get_type_hints

# Raw value types accepted for each primitive type annotation.
_ACCEPTED_TYPES = {str: (str,), bool: (bool,), int: (int,), float: (int, float)}


class SettingsError(ValueError):
    """A setting is unknown, missing or of the wrong type. The message includes its dotted path."""


def parse_setting(target_type: Any, value: Any, key_path: str) -> Any:
    """Validate ``value`` and convert it to ``target_type``, recursing into nested values.

    Dataclasses and named tuples are built from dicts. Omitted fields keep their defaults.
    """
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin in (Union, UnionType):
        non_none_types = [arg for arg in type_args if arg is not NoneType]
        return (
            parse_setting(non_none_types[0], value, key_path)
            if len(non_none_types) == 1
            else value
        )
    if origin is Literal:
        _require(
            value in type_args, key_path, f"one of {', '.join(map(repr, type_args))}"
        )
    elif origin in (Mapping, dict):
        _require(isinstance(value, dict), key_path, "a table")
        return {
            name: parse_setting(type_args[1], item, f"{key_path}.{name}")
            for name, item in value.items()
        }
    elif origin in (Sequence, tuple):
        _require(isinstance(value, list), key_path, "a list")
        is_fixed_length = origin is tuple and ... not in type_args
        item_types = type_args if is_fixed_length else type_args[:1] * len(value)
        _require(
            len(item_types) == len(value), key_path, f"a list of {len(item_types)}"
        )
        return tuple(
            parse_setting(item_type, item, key_path)
            for item_type, item in zip(item_types, value, strict=True)
        )
    elif is_dataclass(target_type) or hasattr(target_type, "_fields"):
        return _parse_record(target_type, value, key_path)
    elif target_type in _ACCEPTED_TYPES:
        _require(
            type(value) in _ACCEPTED_TYPES[target_type],
            key_path,
            f"of type {target_type.__name__}",
        )
    return value


def _parse_record(record_type: type, values: Any, key_path: str) -> Any:
    _require(isinstance(values, dict), key_path, "a table")
    fields = inspect.signature(record_type).parameters
    type_hints = get_type_hints(record_type)
    if unknown_keys := sorted(values.keys() - fields.keys()):
        raise SettingsError(
            f"{key_path}.{unknown_keys[0]} is unknown; choose from {', '.join(fields)}"
        )
    for name, field in fields.items():
        _require(
            name in values or field.default is not field.empty,
            f"{key_path}.{name}",
            "given",
        )
    return record_type(
        **{
            name: parse_setting(type_hints[name], x, f"{key_path}.{name}")
            for name, x in values.items()
        }
    )


def _require(condition: bool, key_path: str, expected: str) -> None:
    if not condition:
        raise SettingsError(f"{key_path} must be {expected}")
