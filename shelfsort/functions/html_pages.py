"""Element extraction from stored shop pages with the standard-library HTML parser.

Two small tree walkers track the open-element stack (tag and classes) and
collect what the crawl needs: category links of the menu, and product items of
listing pages.  Character references are decoded by the parser.  Everything
after extraction (patterns, numbering, white space, dedup) is done by Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class _Walker(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, set[str], int]] = []  # (tag, classes, serial)
        self.serial = 0

    def _open(self, tag: str, attrs) -> tuple[str, set[str], int]:
        classes = set()
        for k, v in attrs:
            if k == "class" and v:
                classes.update(v.split())
        self.serial += 1
        return tag, classes, self.serial

    def handle_starttag(self, tag, attrs):
        node = self._open(tag, attrs)
        self.on_start(node, dict(attrs), attrs)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = self._open(tag, attrs)
        self.on_start(node, dict(attrs), attrs)
        self.on_end(node)

    def handle_endtag(self, tag):
        if not any(t == tag for t, _, _ in self.stack):
            return
        while self.stack:
            node = self.stack.pop()
            self.on_end(node)
            if node[0] == tag:
                break

    def close(self):
        super().close()
        while self.stack:
            self.on_end(self.stack.pop())

    def on_start(self, node, attrs: dict, raw_attrs) -> None:
        pass

    def on_end(self, node) -> None:
        pass


class MenuLinks(_Walker):
    """Links (href, text) of ``a`` elements inside .items inside li inside .category-group, in document order."""

    def __init__(self):
        super().__init__()
        self.links: list[list] = []
        self.open_links: dict[int, int] = {}

    def _qualifies(self) -> bool:
        stage = 0
        for tag, classes, _ in self.stack:
            if stage == 0 and "category-group" in classes:
                stage = 1
            elif stage == 1 and tag == "li":
                stage = 2
            elif stage == 2 and "items" in classes:
                return True
        return False

    def on_start(self, node, attrs, raw_attrs):
        if node[0] == "a" and self._qualifies():
            self.open_links[node[2]] = len(self.links)
            self.links.append([attrs.get("href"), ""])

    def handle_data(self, data):
        for idx in self.open_links.values():
            self.links[idx][1] += data

    def on_end(self, node):
        self.open_links.pop(node[2], None)


class ListingItems(_Walker):
    """Items (li inside ul) of a listing page: first .prd-img img src and first .prd-info .prd-name text."""

    def __init__(self):
        super().__init__()
        self.items: list[list] = []  # [img_src or None, name or None]
        self.open_items: dict[int, int] = {}
        self.open_names: dict[int, list[int]] = {}  # serial of a .prd-name element -> item indexes
        self.name_started: set[int] = set()
        self.name_buf: dict[int, str] = {}

    def _inside(self, cls: str) -> bool:
        return any(cls in classes for _, classes, _ in self.stack)

    def on_start(self, node, attrs, raw_attrs):
        tag, classes, serial = node
        if tag == "li" and any(t == "ul" for t, _, _ in self.stack):
            self.open_items[serial] = len(self.items)
            self.items.append([None, None])
            return
        if not self.open_items:
            return
        if tag == "img" and self._inside("prd-img"):
            for idx in self.open_items.values():
                if self.items[idx][0] is None:
                    self.items[idx][0] = attrs.get("src") or ""
        if "prd-name" in classes and self._inside("prd-info"):
            targets = [idx for idx in self.open_items.values() if idx not in self.name_started]
            if targets:
                self.name_started.update(targets)
                self.open_names[serial] = targets
                self.name_buf[serial] = ""

    def handle_data(self, data):
        for serial in self.open_names:
            self.name_buf[serial] += data

    def on_end(self, node):
        serial = node[2]
        if serial in self.open_names:
            for idx in self.open_names.pop(serial):
                self.items[idx][1] = self.name_buf[serial]
            self.name_buf.pop(serial, None)
        self.open_items.pop(serial, None)


def menu_links(html: str | None) -> list[list]:
    parser = MenuLinks()
    parser.feed(html or "")
    parser.close()
    return parser.links


def listing_items(html: str | None) -> list[list]:
    parser = ListingItems()
    parser.feed(html or "")
    parser.close()
    return parser.items
