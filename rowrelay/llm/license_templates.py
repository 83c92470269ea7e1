"""Text templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class License(NamedTuple):
    """A license and the text templates that identify it.

    Attributes:
        name: The SPDX identifier, if the license has one.
        family: Groups licenses with near-identical text. Only the best match in a family counts.
        terms: ``permissive``, ``copyleft``, ``noncommercial`` or ``reserved``.
        templates: Notices and passages that each identify the license, ignoring case and punctuation.
    """

    name: str
    family: str
    terms: str
    templates: tuple[str, ...]


def _gnu_license(name: str, title: str, version: str) -> License:
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the"
        f" GNU {title} as published by the Free Software Foundation, either version {version} of"
        " the License"
    )
    notices = (
        f"GNU {title}, version {version}",
        f"GNU {title} v{version}",
        _spdx_tag(name),
    )
    return License(name, "GNU", "copyleft", (header, *notices))


def _creative_commons_license(code: str, title: str, terms: str) -> License:
    notices = (f"CC {code} 4.0", f"Creative Commons {title} 4.0")
    return License(f"CC-{code}-4.0", f"CC-{code}", terms, notices)


def _spdx_tag(name: str) -> str:
    return f"License-Identifier: {name}"


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice"
)
_BSD_ENDORSEMENT = (
    "nor the names of its contributors may be used to endorse or promote products derived from"
    " this software without specific prior written permission"
)

# Standard notices and opening passages of widely used public licenses.
LICENSES = (
    License(
        "MIT",
        "MIT",
        "permissive",
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            ' software and associated documentation files (the "Software"), to deal in the Software'
            " without restriction, including without limitation the rights to use, copy, modify,"
            " merge, publish, distribute, sublicense, and/or sell copies of the Software",
            "under the MIT License",
            _spdx_tag("MIT"),
        ),
    ),
    License(
        "Apache-2.0",
        "Apache",
        "permissive",
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License. You may obtain a copy of the License at",
            "Apache License, Version 2.0",
            "Apache License 2.0",
            _spdx_tag("Apache-2.0"),
        ),
    ),
    License(
        "BSD-2-Clause",
        "BSD",
        "permissive",
        (_BSD_CONDITIONS, "BSD 2-Clause License", _spdx_tag("BSD-2-Clause")),
    ),
    License(
        "BSD-3-Clause",
        "BSD",
        "permissive",
        (
            f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
            "BSD 3-Clause License",
            _spdx_tag("BSD-3-Clause"),
        ),
    ),
    License(
        "ISC",
        "ISC",
        "permissive",
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted, provided that the above copyright notice and this"
            " permission notice appear in all copies",
            _spdx_tag("ISC"),
        ),
    ),
    License(
        "Unlicense",
        "Unlicense",
        "permissive",
        ("This is free and unencumbered software released into the public domain",),
    ),
    License(
        "MPL-2.0",
        "MPL",
        "copyleft",
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "Mozilla Public License, version 2.0",
            _spdx_tag("MPL-2.0"),
        ),
    ),
    _gnu_license("GPL-2.0", "General Public License", "2"),
    _gnu_license("GPL-3.0", "General Public License", "3"),
    _gnu_license("LGPL-2.1", "Lesser General Public License", "2.1"),
    _gnu_license("LGPL-3.0", "Lesser General Public License", "3"),
    _gnu_license("AGPL-3.0", "Affero General Public License", "3"),
    License(
        "CC0-1.0", "CC0", "permissive", ("CC0 1.0 Universal", _spdx_tag("CC0-1.0"))
    ),
    _creative_commons_license("BY", "Attribution", "permissive"),
    _creative_commons_license("BY-SA", "Attribution-ShareAlike", "copyleft"),
    _creative_commons_license("BY-ND", "Attribution-NoDerivatives", "reserved"),
    _creative_commons_license("BY-NC", "Attribution-NonCommercial", "noncommercial"),
    _creative_commons_license(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "noncommercial"
    ),
    _creative_commons_license(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "noncommercial"
    ),
    License("All-Rights-Reserved", "Reserved", "reserved", ("All rights reserved",)),
)
