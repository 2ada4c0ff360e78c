"""DataFrame operators: preparation, statistics, sampling, trees and ordinal models."""
