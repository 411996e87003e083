"""Default (label, text) pairs for license detection."""

#: Phrases matched as consecutive words anywhere in a document.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: Single sentences from the standard notices of public licenses.
TEMPLATES = (
    ("agpl", "under the GNU Affero General Public License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "under the Apache 2.0 license"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd", "under the BSD license"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gfdl", "under the GNU Free Documentation License"),
    ("gpl", "under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "under the GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("mpl", "under the Mozilla Public License"),
    ("reserved", "All rights reserved"),
    (
        "reserved",
        "No part of this publication may be reproduced without prior written permission",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
