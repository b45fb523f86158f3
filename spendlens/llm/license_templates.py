"""Default phrase and notice templates for licence scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """The standard wording of a notice, and the key phrases a text must match exactly to receive its label."""

    label: str
    wording: str
    key_phrases: tuple[str, ...]


def phrase_template(label: str, wording: str) -> Template:
    """Build a template that requires an exact phrase match."""
    return Template(label, wording, (wording,))


# Phrases that indicate a licence family wherever they appear in a text.
BASE_PHRASES = (
    phrase_template("cc-by", "cc by"),
    phrase_template("gpl", "general public license"),
    phrase_template("reserved", "all rights reserved"),
)

# GNU licence names and versions, and Creative Commons conditions and versions.
_GNU_LICENSES = {
    "gpl": ("GNU General Public License", ("2", "3")),
    "lgpl": ("GNU Lesser General Public License", ("2.1", "3")),
    "agpl": ("GNU Affero General Public License", ("3",)),
}
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_KINDS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _gnu_notices(family: str, name: str, version: str) -> tuple[Template, ...]:
    label = f"{family}-{float(version)}"
    key_phrases = (name, f"version {version}")
    header = f"under the terms of the {name} as published by the Free Software Foundation, either version {version}"
    return Template(label, header, key_phrases), Template(
        label, f"licensed under the {name}, version {version}", key_phrases
    )


def _creative_commons_notices(kind: str, version: str) -> tuple[Template, ...]:
    label = f"cc-{kind}-{version}"
    name = f"Creative Commons {'-'.join(_CC_CONDITIONS[condition] for condition in kind.split('-'))} {version}"
    return phrase_template(label, f"CC {kind} {version}"), Template(
        label, f"licensed under a {name} License", (name,)
    )


# Opening text of the standard notices for other common licences, labelled by SPDX identifier.
_OTHER_NOTICES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
)

_TEXT_NOTICES = (
    *(
        notice
        for family, (name, versions) in _GNU_LICENSES.items()
        for v in versions
        for notice in _gnu_notices(family, name, v)
    ),
    *(
        notice
        for kind in _CC_KINDS
        for v in _CC_VERSIONS
        for notice in _creative_commons_notices(kind, v)
    ),
    *_OTHER_NOTICES,
)
_SPDX_NOTICES = (
    phrase_template(label, f"SPDX-License-Identifier: {label}")
    for label in sorted({notice.label for notice in _TEXT_NOTICES})
)

NOTICES = (*_TEXT_NOTICES, *_SPDX_NOTICES)
