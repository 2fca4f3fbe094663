"""Readers for landed tables, stored bar files, vendor downloads and provider payloads."""
