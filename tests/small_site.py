"""A synthetic dataset small enough to verify by hand, with one account per edge case of the inactivity rule."""

from tests.support import make_audit_event

AUDIT = [
    make_audit_event("2023-07-05", "tokenCreate", "robot"),
    make_audit_event("2024-06-29", "login", "recent@x.test"),
    make_audit_event("2024-04-01 23:59:59", "login", "day90@x.test"),
    make_audit_event("2024-04-02", "login", "day89@x.test"),
    make_audit_event("2024-03-22", "login", "day100@x.test"),
    make_audit_event("2024-03-21", "login", "day101@x.test"),
    make_audit_event("2024-01-10", "add", target="day101@x.test"),
    make_audit_event("2024-06-01", "createUser", target="New@X.test"),
    make_audit_event("2024-06-28", "login", "refused@x.test", status=401),
    make_audit_event("2023-12-01", "add", target="refused@x.test"),
    make_audit_event("2024-06-29", "oidcTokenAuthorization", "api@x.test"),
    make_audit_event("2024-02-01", "add", target="api@x.test"),
    make_audit_event("2024-05-01", "add", target="workspace@x.test", workspace_id="17"),
    make_audit_event("2023-09-01", "add", target="readded@x.test"),
    make_audit_event("2024-06-15", "add", target="readded@x.test"),
    make_audit_event("2024-06-29", "login", "app@x.test", service_name="apps"),
    make_audit_event("2024-06-20", "tokenLogin", "Token@X.test"),
    make_audit_event("2024-06-29", "login", "robot"),
    make_audit_event("2024-01-01", "add", target="shared@x.test", status=403),
    make_audit_event("2024-03-27", "login", "precedence@x.test"),
    make_audit_event("2024-05-31", "add", target="precedence@x.test"),
    make_audit_event(
        "2024-06-29", "login", user_identity=None, response=None, request_params=None
    ),
]

_USER_NAMES = "recent day90 day89 day100 day101 new refused api workspace readded app token shared precedence silent"
EXPORT = [
    *((name, f"{name}@x.test", True) for name in _USER_NAMES.split()),
    ("twin", "Shared@X.test", True),
    ("robot", "robot", True),
    ("blank", "", True),
    ("unnamed", None, True),
    ("off", "off@x.test", False),
    ("undecided", "undecided@x.test", None),
]

SAFELIST = [
    ("Silent@X.test", "break_glass"),
    ("silent@x.test", None),
    (" api@x.test", None),
    (None, None),
]

# Expected activity basis and days inactive for each flagged account, as of 2024-06-30.
FLAGGED = {
    "day90": ("login", 90),
    "day100": ("login", 100),
    "precedence": ("login", 95),
    "day101": ("onboarding", 172),
    "refused": ("onboarding", 212),
    "api": ("onboarding", 150),
    "readded": ("onboarding", 303),
    "shared": ("onboarding", 181),
    "twin": ("onboarding", 181),
    "workspace": ("floor", 361),
    "app": ("floor", 361),
    "silent": ("floor", 361),
    "robot": ("floor", 361),
    "blank": ("floor", 361),
}
TARGETS = sorted(FLAGGED.keys() - {"silent"})
