"""Column expressions: phones, the call subscriber and UTC clock labels."""
