"""Readers and writers for input tables, CSV, JSON, directory trees and committed outputs."""
