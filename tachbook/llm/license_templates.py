"""Text templates for licence detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence name or notice. A template without ``key_phrases`` is a name and must match word for word.

    Notices are fuzzy-matched: most of the words and all of the key phrases must be present.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the three most common licences.
COMMON_NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Other licence names and their SPDX identifiers.
OTHER_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("agpl", "SPDX-License-Identifier: AGPL"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("boost", "Boost Software License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 3.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("mpl", "SPDX-License-Identifier: MPL"),
)

# Grant clauses from published licences and their standard headers.
NOTICES = (
    LicenseTemplate(
        "apache",
        "Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("except in compliance with", "apache"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("redistribution and use", "are permitted provided"),
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
        ("you can redistribute it", "Free Software Foundation"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("is hereby granted free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely",
        ("is granted to anyone", "including commercial applications"),
    ),
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
