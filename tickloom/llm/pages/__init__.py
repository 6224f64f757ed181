"""Main text extraction from web pages: HTML parsing, node features, boosted trees and hierarchical decoding."""
