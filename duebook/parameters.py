"""Parse TOML job parameters and convert them to the types declared in the job's signature."""

from __future__ import annotations

import inspect
import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import is_dataclass
from decimal import Decimal
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from duebook.catalog import Job


class BadParameter(ValueError):
    """Raised when a job parameter is unknown or has an invalid value."""


def get_default_parameters(job: Job) -> dict[str, Any]:
    """Return a job's keyword-only parameters and their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def parse_parameters(job: Job, documents: Iterable[str]) -> dict[str, Any]:
    """Parse TOML documents into keyword arguments for a job. Later documents override earlier ones."""
    values: dict[str, Any] = {}
    for document in documents:
        try:
            values = _deep_merge(values, tomllib.loads(document, parse_float=Decimal))
        except tomllib.TOMLDecodeError as exc:
            raise BadParameter(f"{document!r} is not TOML: {exc}") from exc
    type_hints = get_type_hints(job)
    return _convert_fields(
        values,
        {name: type_hints[name] for name in get_default_parameters(job)},
        job.__name__,
    )


def _deep_merge(base: Any, override: Any) -> Any:
    if not (isinstance(base, dict) and isinstance(override, dict)):
        return override
    return base | {
        name: _deep_merge(base.get(name), value) for name, value in override.items()
    }


def _convert_fields(
    values: Mapping[str, Any], field_types: Mapping[str, Any], parent_name: str
) -> dict[str, Any]:
    unknown_names = [name for name in values if name not in field_types]
    if unknown_names:
        raise BadParameter(
            f"{parent_name} has no parameter {', '.join(unknown_names)}; it has {', '.join(field_types) or 'none'}"
        )
    return {
        name: _convert_value(value, field_types[name], name)
        for name, value in values.items()
    }


def _convert_value(value: Any, target_type: Any, name: str) -> Any:
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin is UnionType:
        return _convert_value(
            value,
            next(type_arg for type_arg in type_args if type_arg is not NoneType),
            name,
        )
    if origin is Mapping and isinstance(value, dict):
        return {
            key: _convert_value(item, type_args[1], f"{name}.{key}")
            for key, item in value.items()
        }
    if origin is Sequence and isinstance(value, list):
        return tuple(_convert_value(item, type_args[0], name) for item in value)
    if origin is tuple and isinstance(value, list) and len(value) == len(type_args):
        return tuple(
            _convert_value(item, type_arg, name)
            for item, type_arg in zip(value, type_args, strict=True)
        )
    if is_dataclass(target_type) and isinstance(value, dict):
        fields = _convert_fields(value, get_type_hints(target_type), name)
        try:
            return target_type(**fields)
        except (TypeError, ValueError) as exc:
            raise BadParameter(f"{name}: {exc}") from exc
    if target_type in (Decimal, float) and type(value) in (int, Decimal):
        return target_type(value)
    if type(value) is target_type:
        return value
    raise BadParameter(
        f"{name} must be {inspect.formatannotation(target_type)}, not {value!r}"
    )
