"""Column layouts of the public price feed files and of the lake tables.

The feed column names are Spanish because they are the published file format.
Each layout lists (name, type) in file order; type is 'int', 'bigint',
'decimal' (10,2), 'coord' (10,6) or 'string'.
"""

from __future__ import annotations

PRODUCT_FILE = "productos.csv"
STORE_FILE = "sucursales.csv"
BANNER_FILE = "comercio.csv"
# The three files of a complete dataset, in sorted order.
REQUIRED_FILES = [BANNER_FILE, PRODUCT_FILE, STORE_FILE]

# productos.csv: 17 columns.
PRICE_COLUMNS = [
    ("id_comercio", "int"),
    ("id_bandera", "int"),
    ("id_sucursal", "int"),
    ("id_producto", "bigint"),
    ("productos_ean", "int"),
    ("productos_descripcion", "string"),
    ("productos_cantidad_presentacion", "decimal"),
    ("productos_unidad_medida_presentacion", "string"),
    ("productos_marca", "string"),
    ("productos_precio_lista", "decimal"),
    ("productos_precio_referencia", "decimal"),
    ("productos_cantidad_referencia", "decimal"),
    ("productos_unidad_medida_referencia", "string"),
    ("productos_precio_unitario_promo1", "decimal"),
    ("productos_leyenda_promo1", "string"),
    ("productos_precio_unitario_promo2", "decimal"),
    ("productos_leyenda_promo2", "string"),
]

# sucursales.csv: 21 columns.
STORE_COLUMNS = [
    ("id_comercio", "int"),
    ("id_bandera", "int"),
    ("id_sucursal", "int"),
    ("sucursales_nombre", "string"),
    ("sucursales_tipo", "string"),
    ("sucursales_calle", "string"),
    ("sucursales_numero", "string"),
    ("sucursales_latitud", "coord"),
    ("sucursales_longitud", "coord"),
    ("sucursales_observaciones", "string"),
    ("sucursales_barrio", "string"),
    ("sucursales_codigo_postal", "string"),
    ("sucursales_localidad", "string"),
    ("sucursales_provincia", "string"),
    ("sucursales_lunes_horario_atencion", "string"),
    ("sucursales_martes_horario_atencion", "string"),
    ("sucursales_miercoles_horario_atencion", "string"),
    ("sucursales_jueves_horario_atencion", "string"),
    ("sucursales_viernes_horario_atencion", "string"),
    ("sucursales_sabado_horario_atencion", "string"),
    ("sucursales_domingo_horario_atencion", "string"),
]

# comercio.csv: 7 required columns and the optional spec version.
BANNER_COLUMNS = [
    ("id_comercio", "int"),
    ("id_bandera", "int"),
    ("comercio_cuit", "string"),
    ("comercio_razon_social", "string"),
    ("comercio_bandera_nombre", "string"),
    ("comercio_bandera_url", "string"),
    ("comercio_ultima_actualizacion", "string"),
    ("comercio_version_sepa", "string"),
]

PRICE_KEY = ["id_comercio", "id_bandera", "id_sucursal", "id_producto"]
STORE_KEY = ["id_comercio", "id_bandera", "id_sucursal"]
BANNER_KEY = ["id_comercio", "id_bandera"]

# Columns of the narrow price fact stored in the lake.
LAKE_PRICE_COLUMNS = [
    "dataset", "id_comercio", "id_bandera", "id_sucursal", "id_producto",
    "productos_ean", "productos_precio_lista", "productos_precio_referencia",
]

# Columns of the product catalog.
PRODUCT_COLUMNS = [
    "id_comercio", "id_producto", "productos_descripcion", "productos_marca",
    "productos_unidad_medida_presentacion", "productos_unidad_medida_referencia",
    "productos_cantidad_presentacion", "productos_cantidad_referencia",
]

# Lake table names.
PRICES = "prices"
STORES = "stores"
BANNERS = "banners"
PRODUCTS = "products"
MANIFEST = "datasets"
