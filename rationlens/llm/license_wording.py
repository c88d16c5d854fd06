"""Names and notice text of common licences, used to train the scanner and to confirm its findings."""

from typing import NamedTuple


class LicenseWording(NamedTuple):
    names: tuple[str, ...]
    sentences: tuple[str, ...] = ()


# Common names of each licence family and distinctive sentences from its standard notices.
LICENSE_FAMILIES = {
    "MIT": LicenseWording(
        ("MIT License", "MIT Licence", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "The above copyright notice and this permission notice shall be included in all copies",
        ),
    ),
    "Apache": LicenseWording(
        ("Apache License", "Apache Software License", "Apache 2.0"),
        (
            "SPDX-License-Identifier: Apache",
            "You may obtain a copy of the License at http://www.apache.org/licenses",
        ),
    ),
    "BSD": LicenseWording(
        ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
        (
            "SPDX-License-Identifier: BSD",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ),
    ),
    "ISC": LicenseWording(
        ("ISC License",),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ),
    ),
    "MPL": LicenseWording(
        ("Mozilla Public License", "MPL 2.0"), ("SPDX-License-Identifier: MPL",)
    ),
    "GPL": LicenseWording(
        ("GNU General Public License", "GNU GPL", "GPL license"),
        ("SPDX-License-Identifier: GPL",),
    ),
    "LGPL": LicenseWording(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
        ),
        ("SPDX-License-Identifier: LGPL",),
    ),
    "AGPL": LicenseWording(
        ("GNU Affero General Public License", "GNU AGPL"),
        ("SPDX-License-Identifier: AGPL",),
    ),
    "CC-BY": LicenseWording(("CC BY", "Creative Commons Attribution")),
    "CC-BY-SA": LicenseWording(("CC BY-SA", "Creative Commons Attribution-ShareAlike")),
    "CC-BY-ND": LicenseWording(
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives")
    ),
    "CC-BY-NC": LicenseWording(
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
        )
    ),
    "public-domain": LicenseWording(
        ("CC0 1.0", "Creative Commons Zero"),
        (
            "This is free and unencumbered software released into the public domain",
            "dedicated to the public domain",
        ),
    ),
    "proprietary": LicenseWording(
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced",
        ),
    ),
}

# Licences outside the families above. Together with synthetic names, they are used to train the unknown class.
OTHER_LICENSE_NAMES = (
    "Eclipse Public License",
    "Artistic License",
    "Boost Software License",
    "European Union Public Licence",
    "Open Database License",
    "GNU Free Documentation License",
    "Server Side Public License",
)

# Format strings for notices; the placeholder is the licence name.
NOTICE_FORMATS = (
    "{}",
    "License: {}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This project is made available under a {} license",
    "Use of this source code is governed by the {}",
    "You can redistribute it and/or modify it under the terms of the {} as published by its authors",
)
VERSION_SUFFIXES = (
    "",
    "",
    " version 2",
    ", version 3",
    ", Version 2.0",
    " 1.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    " v2.1",
)

# Hard negatives: synthetic sentences that use licence vocabulary but are not notices.
NON_LICENSE_SENTENCES = (
    "The pilot lost a license and the right to work under the new terms",
    "A licensed guide is available for the general public",
    "The Apache helicopter was released from service",
    "Students of MIT published a new version of the software",
    "All seats are reserved for members with voting rights",
    "The commons were open to creative use by any person, free of charge",
    "Permission to use the library is granted under these conditions",
    "This work is distributed in two parts, and a copy is included",
)
