"""Detect the script (writing system) of a letter from Unicode block ranges."""

import unicodedata

# Inclusive code point ranges. Kana and Han count as one script, since Japanese words mix them.
SCRIPT_RANGES = {
    "latin": (
        (0x41, 0x2AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F), (0xA640, 0xA69F)),
    "armenian": ((0x530, 0x58F),),
    "hebrew": ((0x590, 0x5FF), (0xFB1D, 0xFB4F)),
    "arabic": (
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "devanagari": ((0x900, 0x97F),),
    "bengali": ((0x980, 0x9FF),),
    "gurmukhi": ((0xA00, 0xA7F),),
    "gujarati": ((0xA80, 0xAFF),),
    "odia": ((0xB00, 0xB7F),),
    "tamil": ((0xB80, 0xBFF),),
    "telugu": ((0xC00, 0xC7F),),
    "kannada": ((0xC80, 0xCFF),),
    "malayalam": ((0xD00, 0xD7F),),
    "sinhala": ((0xD80, 0xDFF),),
    "thai": ((0xE00, 0xE7F),),
    "lao": ((0xE80, 0xEFF),),
    "tibetan": ((0xF00, 0xFFF),),
    "myanmar": ((0x1000, 0x109F),),
    "georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "ethiopic": ((0x1200, 0x139F),),
    "khmer": ((0x1780, 0x17FF),),
    "han_and_kana": (
        (0x3005, 0x30FF),
        (0x3400, 0x9FFF),
        (0xF900, 0xFAFF),
        (0xFF66, 0xFF9F),
        (0x20000, 0x323AF),
    ),
}

# The scripts that are written without spaces between words.
UNSPACED_SCRIPTS = ("thai", "lao", "myanmar", "khmer", "han_and_kana")
UNSPACED_RANGES = [block for name in UNSPACED_SCRIPTS for block in SCRIPT_RANGES[name]]
# The same ranges as a regex character class.
UNSPACED_CHARACTER = (
    "["
    + "".join(rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in UNSPACED_RANGES)
    + "]"
)

# Reserved script ids returned by `script_of`. The ids of the named scripts start after these.
NO_LETTER, MARK, OTHER_SCRIPT = range(3)
SCRIPT_COUNT = OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)


def script_of(character: str) -> int:
    if not character.isalpha():
        return MARK if unicodedata.category(character).startswith("M") else NO_LETTER
    code_point = ord(character)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        if any(first <= code_point <= last for first, last in blocks):
            return script_id
    return OTHER_SCRIPT


def is_unspaced(character: str) -> bool:
    return any(first <= ord(character) <= last for first, last in UNSPACED_RANGES)
