"""Labelled point data and linear SVM training, prediction and evaluation."""
