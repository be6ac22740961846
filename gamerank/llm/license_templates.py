"""Text templates for detecting common licenses. Double braces mark the phrases required for a match."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text variant of the license `label`, identified by a unique `name`."""

    name: str
    label: str
    text: str

    @classmethod
    def phrase(cls, label: str, notice: str) -> LicenseTemplate:
        """Create a template for a short notice that must match as a contiguous phrase. The notice is also its name."""
        return cls(notice, label, "{{" + notice + "}}")


# Short notices, keyed by license label.
_NOTICES = {
    "mit": (
        "under the mit license",
        "under the mit licence",
        "spdx license identifier mit",
    ),
    "apache-2": (
        "apache license version 2",
        "under the apache 2 0 license",
        "spdx license identifier apache 2 0",
    ),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial"),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike"),
    "cc-by-nd": ("cc by nd", "creative commons attribution noderivatives"),
    "cc-by": ("cc by 4 0", "cc by 3 0", "creative commons attribution 4 0"),
    "cc0": ("cc0 1 0", "creative commons zero"),
    "gpl-2": (
        "gnu general public license version 2",
        "spdx license identifier gpl 2 0",
    ),
    "gpl-3": (
        "gnu general public license version 3",
        "spdx license identifier gpl 3 0",
    ),
    "lgpl": ("gnu lesser general public license", "spdx license identifier lgpl"),
    "agpl-3": ("gnu affero general public license", "spdx license identifier agpl 3 0"),
    "mpl-2": ("mozilla public license version 2", "spdx license identifier mpl 2 0"),
    "bsd": ("under the bsd license", "spdx license identifier bsd"),
    "isc": ("under the isc license", "spdx license identifier isc"),
    "all-rights-reserved": ("all rights reserved",),
}

_GPL_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {{GNU General Public License}} as published by the Free Software Foundation, {{either version %d}} of the License,
    or (at your option) any later version."""

# Official grant clauses and file headers, keyed by license label.
_GRANTS = {
    "mit": """
        {{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software {{without restriction}}, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so""",
    "apache-2": """
        Licensed under the {{Apache License, Version 2.0}} (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "gpl-2": _GPL_HEADER % 2,
    "gpl-3": _GPL_HEADER % 3,
    "mpl-2": """
        This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "bsd": """
        {{Redistribution and use in source and binary forms}}, with or without modification, {{are permitted}}
        provided that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose
        {{with or without fee is hereby granted}}, provided that the above copyright notice and this permission notice
        appear in all copies.""",
    "zlib": """
        {{Permission is granted to anyone}} to use this software for any purpose, including commercial applications,
        and to {{alter it and redistribute it freely}}, subject to the following restrictions""",
    "unlicense": """
        This is {{free and unencumbered software released into the public domain}}. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
}

COMMON_LICENSES = (
    *(
        LicenseTemplate.phrase(label, notice)
        for label, notices in _NOTICES.items()
        for notice in notices
    ),
    *(
        LicenseTemplate(f"{label} grant", label, text)
        for label, text in _GRANTS.items()
    ),
)
