"""Default license phrases and notice templates for license detection."""

# Maps each license name to its label. A name matches wherever its words occur consecutively.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Maps each license variant to the parent license whose notice it mostly repeats.
VARIANT_OF = {
    "agpl": "gpl",
    "cc-by-nc": "cc-by",
    "cc-by-nd": "cc-by",
    "cc-by-sa": "cc-by",
    "lgpl": "gpl",
}

# Sentences from the standard notices of common licenses, keyed by label.
LICENSE_TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "all-rights-reserved": ["All rights reserved."],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ],
    "cc-by": [
        "Licensed under CC BY",
        "Licensed under a Creative Commons Attribution License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": ["Licensed under CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "gpl": [
        "Licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "CC0 1.0 Universal Public Domain Dedication",
    ],
}
